"""Run a job: ``python -m outyears JOB --data-dir DIR``. Omit ``JOB`` to list the available jobs."""

import argparse
import ast
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from outyears import plans, streaming
from outyears.schema import BUDGET_TYPES
from outyears.session import build_session
from outyears.settings import Edition, ExportOptions

Job = Callable[..., DataFrame]

_NON_JOB_MODULES = ("inputs", "runner")


def find_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name.

    A job is a public function that takes ``spark`` and ``data_dir`` and returns a DataFrame.
    If no modules are given, the ledger job modules are searched.
    """
    modules = modules or [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if module.name not in _NON_JOB_MODULES
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(func)
    }


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or find_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
        }
        print(
            "".join(f"{name:32}{summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    if args.job not in jobs:
        parser.error(
            f"there is no job {args.job!r}; run without arguments to list the jobs"
        )
    if not (args.data_dir or args.raw_dir):
        parser.error("give --data-dir, or --raw-dir for a job that reads raw files")
    try:
        job_kwargs = _get_job_kwargs(jobs[args.job], args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    result_df = jobs[args.job](build_session(), args.data_dir, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        not func.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="outyears", description="Run one job.")
    parser.add_argument("job", nargs="?", help="the job's name; leave out to list them")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other argument of the job, such as places=20",
    )

    path_group = parser.add_argument_group("folders")
    path_group.add_argument("--data-dir", help="the input tables")
    path_group.add_argument(
        "--raw-dir", help="downloaded files, in place of their tables"
    )
    path_group.add_argument(
        "--out-dir", help="where the job keeps its tables; temporary by default"
    )
    path_group.add_argument(
        "--export-dir", help="where CSV products go; without it, export is off"
    )
    path_group.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )

    edition_group = parser.add_argument_group("what to compile")
    edition_group.add_argument("--budget-type", choices=BUDGET_TYPES)
    edition_group.add_argument("--from-year", type=int, help="the first vintage")
    edition_group.add_argument("--to-year", type=int, help="the current vintage")
    edition_group.add_argument(
        "--index-base-year", type=int, help="the base year of its price index"
    )
    edition_group.add_argument(
        "--security-per-line",
        action="store_true",
        default=None,
        help="count only discretionary lines as security",
    )
    edition_group.add_argument(
        "--dotted-headers", action="store_true", help="export base.year, FY, ..."
    )
    return parser


def _get_job_kwargs(job: Job, args: argparse.Namespace) -> dict:
    """Build the job's keyword arguments. Raise ``ValueError`` for options it does not accept."""
    job_params = inspect.signature(job).parameters
    cli_args = {name: value for name, value in vars(args).items() if value is not None}
    edition_args = {
        field.name: cli_args[field.name]
        for field in fields(Edition)
        if field.name in cli_args
    }
    edition = Edition(**edition_args)
    kwargs = {
        name: cli_args[name] for name in ("raw_dir", "out_dir") if name in cli_args
    }
    if "edition" in job_params:
        kwargs["edition"] = edition
    elif "vintages" in job_params and edition_args.keys() <= {"from_year", "to_year"}:
        kwargs["vintages"] = edition.vintages
    elif "vintage" in job_params and edition_args.keys() == {"to_year"}:
        kwargs["vintage"] = edition.to_year
    else:
        kwargs |= edition_args
    if "export" in job_params or args.export_dir or args.dotted_headers:
        kwargs["export"] = ExportOptions(
            args.export_dir,
            enabled=bool(args.export_dir),
            dotted_headers=args.dotted_headers,
        )
    kwargs |= dict(map(_setting, args.set))
    if unsupported := sorted(kwargs.keys() - job_params.keys()):
        raise ValueError(f"{job.__name__} does not take: {', '.join(unsupported)}")
    return kwargs


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value
