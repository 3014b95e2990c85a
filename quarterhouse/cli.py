"""Command-line interface for listing jobs and running them against a directory of input tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from quarterhouse.config import Settings
from quarterhouse.session import create_session
from quarterhouse.sinks.storage import Folder
from quarterhouse.sinks.tables import superseded_folders
from quarterhouse.sinks.warehouse import Warehouse

Job = Callable[..., DataFrame]

# Packages that contain a ``jobs`` module, in pipeline order.
AREAS = (
    "plans",
    "ingestion",
    "layers",
    "quality",
    "history",
    "analytics",
    "models",
    "streaming",
)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = import_module(f"quarterhouse.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs(areas: Sequence[str] = AREAS) -> dict[str, Job]:
    """Return all jobs in the given packages, keyed by name."""
    return {name: job for area in areas for name, job in get_area_jobs(area).items()}


def main(argv: Sequence[str] | None = None, areas: Sequence[str] = AREAS) -> None:
    """Run a CLI command using the jobs in the given packages. Exits with a non-zero status on error."""
    options = _build_parser(areas).parse_args(argv)
    options.command(options)


def _list(options: argparse.Namespace) -> None:
    for area in options.areas:
        print(
            f"\n{area}: {import_module(f'quarterhouse.{area}').__doc__.splitlines()[0]}"
        )
        for name, job in get_area_jobs(area).items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    job = get_all_jobs(options.areas)[options.job]
    print(inspect.getdoc(job))
    for name, default in _get_default_params(job).items():
        print(f"  --param {name}={json.dumps(default, separators=(',', ':'))}")


def _run(options: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quarterhouse").setLevel(logging.INFO)
    job = get_all_jobs(options.areas)[options.job]
    params = {name: _parse_param_value(value) for name, value in options.param}
    if unknown_params := params.keys() - _get_default_params(job).keys():
        raise SystemExit(
            f"{options.job} has no parameter {', '.join(sorted(unknown_params))}."
        )
    result_df = job(create_session(dict(options.conf)), options.data_dir, **params)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _superseded(options: argparse.Namespace) -> None:
    spark = create_session(dict(options.conf))
    settings = Settings(spark)
    folders = Warehouse(spark).superseded_folders()
    for root in settings.lasting_roots:
        for name in sorted(Folder(spark, root).subfolders()):
            folders += superseded_folders(spark, f"{root}/{name}")
    if options.runs:
        folders += [
            f"{settings.runs_root}/{name}"
            for name in sorted(Folder(spark, settings.runs_root).subfolders())
        ]
    for folder in folders:
        print(folder)


def _get_default_params(job: Job) -> dict[str, object]:
    """Return a job's parameter defaults by name, excluding the session and data directory."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }


def _parse_param_value(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser(areas: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quarterhouse", description=import_module("quarterhouse").__doc__
    )
    parser.set_defaults(areas=areas)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="name every job and say what it does"
    ).set_defaults(command=_list)

    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and show its parameters"
    )
    describe_parser.add_argument("job", choices=get_all_jobs(areas), metavar="job")
    describe_parser.set_defaults(command=_describe)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=get_all_jobs(areas), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    repeatable_kwargs = {"action": "append", "default": [], "type": _assignment}
    run_parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable_kwargs
    )
    run_parser.add_argument(
        "--param",
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or text",
        **repeatable_kwargs,
    )
    run_parser.add_argument(
        "--output", help="a new folder that takes the whole result as Parquet"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many rows to print when there is no --output",
    )
    run_parser.set_defaults(command=_run)

    superseded_parser = subparsers.add_parser(
        "superseded", help="name the folders of table contents that have been replaced"
    )
    superseded_parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable_kwargs
    )
    superseded_parser.add_argument(
        "--runs",
        action="store_true",
        help="also the own folders of all runs, running ones too",
    )
    superseded_parser.set_defaults(command=_superseded)
    return parser
