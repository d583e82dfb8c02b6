"""Entry point for `python -m tickfolio` and spark-submit."""

from tickfolio.cli import main

if __name__ == "__main__":
    main()
