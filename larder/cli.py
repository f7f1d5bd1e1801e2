"""The command line: list the jobs, or run one and show or store its result."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from larder import models, plans, streaming
from larder.session import build_session
from larder.sources.stored import SnapshotTable

JOB_PACKAGES = (plans, models, streaming)


def find_jobs(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions, except ``read_*``, that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_job_signature = list(signature.parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                is_candidate = (
                    function.__module__ == module_info.name
                    and not name.startswith(("_", "read_"))
                )
                if has_job_signature and is_candidate:
                    jobs[name] = function
    return jobs


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--input", required=True, help="folder of the input tables, or catalog:DATABASE"
    )
    run_parser.add_argument(
        "--output",
        help="folder to store the result in; without it, first rows are shown",
    )
    run_parser.add_argument(
        "--master", help="Spark master, if not started by spark-submit"
    )
    run_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = find_jobs(packages)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:33} {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'larder list'")
    job, options = jobs[args.job], dict(args.set)
    parameters = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(set(options) - set(parameters)):
        parser.error(f"{args.job} takes {parameters}, not {unknown_options}")
    job_writes_output = "output_dir" in parameters
    if job_writes_output:
        options.setdefault("output_dir", args.output)

    result = job(build_session(args.master), args.input, **options)
    if args.output and not job_writes_output:
        print(
            f"Stored {SnapshotTable.store(result, args.output).count()} rows in {args.output}"
        )
    else:
        result.show(truncate=60)
