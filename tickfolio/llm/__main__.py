"""Command-line entry point for the corpus jobs: `python -m tickfolio.llm list | run`."""

from tickfolio.cli import main
from tickfolio.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
