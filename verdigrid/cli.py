"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from verdigrid.plans import (
    archive,
    catalogs,
    fields,
    ingest,
    layers,
    learning,
    projections,
    rendering,
    summaries,
    time_series,
)
from verdigrid.session import build_session
from verdigrid.storage.outputs import write_parquet
from verdigrid.streaming import imagery, requests

_DESCRIPTION = "Satellite imagery analytics on Spark."
_JOB_MODULES = (
    ingest,
    archive,
    catalogs,
    summaries,
    rendering,
    layers,
    fields,
    time_series,
    projections,
    learning,
)

Jobs = dict[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: job
    for module in (*_JOB_MODULES, imagery, requests)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Help text for options shared across jobs. Job-specific options are documented in the job's docstring.
_SHARED_OPTIONS = {
    "output": "folder to write to, instead of a scratch folder",
    "catalog": "catalog or tile table to read, if it isn't in the source",
    "timed_catalog": "space-time catalog or tile table to read, if it isn't in the source",
    "bands": "band labels as in the file names, in the order wanted",
    "epsg": "CRS of the target grid: 3857 or 4326",
    "tile_size": "cells along one side of a tile",
    "edges": "bounds between vegetation classes, on NDVI times 100",
    "axis_order": "order of the two numbers of a polygon's points",
    "antimeridian": "let edges take the short way round the globe, across the 180th meridian",
    "ramp": "colours as break:rrggbbaa;break:rrggbbaa",
    "period": "week, month, quarter or year",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
    "files_per_batch": "the most input files in one micro-batch",
}


def build_parser(
    jobs: Jobs = JOBS, description: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="verdigrid", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "source", help="a folder of <table>.parquet tables, or the job's main input"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            default_suffix = (
                "" if parameter.default is None else " (default: %(default)s)"
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=_SHARED_OPTIONS.get(parameter.name, "") + default_suffix,
                **_get_argparse_kwargs(parameter.annotation),
            )
        subparser.add_argument(
            "--result",
            help="new Parquet folder for the returned rows, instead of showing some",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    description: str = _DESCRIPTION,
) -> None:
    options = vars(build_parser(jobs, description).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    result_df = jobs[job_name](build_session(f"verdigrid {job_name}"), **options)
    if result_path:
        write_parquet(result_df, result_path)
    else:
        result_df.show()


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", "type": type_args[0]}
    return (
        {"action": argparse.BooleanOptionalAction}
        if annotation is bool
        else {"type": annotation}
    )
