"""Command-line interface: `python -m tickfolio list | run | batch`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tickfolio.batch import run_batch
from tickfolio.jobs import feeds, files, models, portfolios, series, streams
from tickfolio.operators.rolling import DEFAULT_WINDOW
from tickfolio.session import build_session
from tickfolio.sources.flat_csv import write_csv
from tickfolio.sources.tables import write_table

WRITERS = {"parquet": write_table, "csv": write_csv}
JOB_MODULES = (series, feeds, files, portfolios, streams, models)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions in `modules` whose first parameters are `spark` and `data_dir`."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickfolio", description="Market and portfolio analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default the one that Spark is configured with",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument("job", choices=job_names, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="name=value",
        help="for example window=50",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="replace FOLDER with the result instead of showing it",
    )
    run.add_argument("--format", choices=WRITERS, default="parquet")

    batch = subparsers.add_parser(
        "batch", help="turn CSV ticks and JSON portfolios into metrics and snapshots"
    )
    batch.add_argument("tick_folder")
    batch.add_argument("portfolio_folder")
    batch.add_argument("output_folder")
    batch.add_argument("--window", type=int, default=DEFAULT_WINDOW)
    batch.add_argument(
        "--timestamp-pattern",
        help="a Spark datetime pattern, if times are not in ISO form",
    )
    batch.add_argument(
        "--bare-snapshots",
        action="store_true",
        help="also write each tree alone into its own file",
    )
    batch.add_argument(
        "--indent",
        type=int,
        metavar="SPACES",
        help="write those files too, laid out for reading",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the arguments and run the requested command, using the jobs defined in `modules`."""
    jobs = discover_jobs(modules)
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{job.__doc__}")
    elif args.command == "batch":
        folders = args.tick_folder, args.portfolio_folder, args.output_folder
        options = args.window, args.timestamp_pattern, args.bare_snapshots, args.indent
        summary = run_batch(build_session(args.master), *folders, *options)
        summary.show(truncate=False)
    else:
        job, options = jobs[args.job], dict(args.options)
        valid_options = list(inspect.signature(job).parameters)[2:]
        if not set(options) <= set(valid_options):
            parser.error(
                f"{args.job} takes these options: {', '.join(valid_options) or 'none'}"
            )
        result = job(build_session(args.master), args.data_dir, **options)
        if args.save:
            WRITERS[args.format](result, args.save)
        else:
            result.show()
