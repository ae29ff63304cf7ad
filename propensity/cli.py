"""Command-line interface: ``python -m propensity JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from propensity import plans
from propensity.runtime import resolve_output_folder
from propensity.session import build_session
from propensity.sources.parquet_files import write_table

Job = Callable[..., DataFrame]


def find_jobs(modules: Iterable[ModuleType] | None = None) -> dict[str, Job]:
    """Discover public functions taking ``(spark, data_dir, ...)``, by default in ``propensity.plans``."""
    if modules is None:
        module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _argparse_options(default: object) -> dict:
    """Infer ``add_argument`` options from a default: tuples take multiple values, mappings take JSON."""
    if isinstance(default, Mapping):
        return {"type": json.loads, "metavar": "JSON"}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "*"}
    return {"type": str if default is None else type(default)}


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="propensity", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output-dir", help="default: a new folder in spark.checkpoint.dir"
        )
        subparser.add_argument(
            "--master", help="such as local[8]; default: as Spark is configured"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.name != "output_dir":
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help="default: %(default)s",
                    **_argparse_options(param.default),
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run one job, write its main result as a Parquet table, and show the first rows."""
    jobs = jobs or find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    spark = build_session(options.pop("master"))
    folder = resolve_output_folder(spark, job_name, options.pop("output_dir"))
    if "output_dir" in inspect.signature(jobs[job_name]).parameters:
        options["output_dir"] = folder
    result_folder = f"{folder}/result-{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
    write_table(
        jobs[job_name](spark, options.pop("data_dir"), **options), result_folder
    ).show()
    print(f"The result is in {result_folder}")
