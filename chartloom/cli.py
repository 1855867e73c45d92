"""Run a job on a health-record snapshot. If no job is given, list the available jobs."""

import argparse
import inspect
import json
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import SparkSession

from chartloom.jobs import JOBS
from chartloom.plans.serving import open_serving_store
from chartloom.session import build_session
from chartloom.sources.readers import catalog_reader, file_reader
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import Snapshot


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, trying the value as JSON, then as an ISO date, and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartloom", description=__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="job")
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument("--input", help="folder that holds the snapshot's tables")
    source_group.add_argument("--database", help="catalog database that holds them")
    source_group.add_argument(
        "--store", help="the --output of an earlier serving_store run"
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help="file format of --input: parquet, orc or json",
    )
    parser.add_argument(
        "--native",
        action="store_true",
        help="the tables are the record system's own, not a snapshot's",
    )
    parser.add_argument(
        "--output", help="folder under which the job stores its tables and documents"
    )
    parser.add_argument(
        "--result",
        help="also store the rows that the job returns as Parquet at this new path",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print the first N rows that the job returns",
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job argument",
    )
    return parser


def _load_snapshot(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    if args.store:
        return open_serving_store(spark, args.store)
    if args.native:
        reader = (
            file_reader(spark, args.input, args.format)
            if args.input
            else catalog_reader(spark, args.database)
        )
        return Snapshot.from_native(spark, reader, args.input or args.database)
    if args.input:
        return Snapshot.from_folder(spark, args.input, args.format)
    return Snapshot.from_catalog(spark, args.database)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``chartloom`` command-line interface."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    if not (args.input or args.database or args.store):
        parser.error("one of --input, --database and --store is required")
    if not (args.output or args.result or args.show):
        parser.error("one of --output, --result and --show is required")

    spark = build_session()
    job = JOBS[args.job]
    options = dict(args.set)
    snapshot = _load_snapshot(spark, args)
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, snapshot, output=args.output, **options)
    else:
        result_df = job(spark, snapshot, **options)
        if args.output:
            result_df = write_table(result_df, f"{args.output}/{args.job}")
    if args.result:
        result_df.write.parquet(args.result)
    if args.show:
        result_df.show(args.show)
