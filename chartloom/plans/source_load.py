"""Load a raw snapshot into one validated table per source, quarantining rows without an owner ID."""

from collections.abc import Callable
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.concurrency import run_concurrently
from chartloom.functions.columns import case_when, is_true, project
from chartloom.functions.records import is_not_deleted, is_nonzero_id
from chartloom.sources.schemas import DATABASE_TABLES, TABLES, TableSpec
from chartloom.sources.sinks import publish, read_table, write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import ScratchSpace, is_directory, resolve_output_dir

_UNDECLARED = "undeclared"
_QUARANTINE = "quarantine"


def _quarantine_reason(table: TableSpec) -> Column:
    """Return the reason a row is quarantined, or null if it is valid."""

    def reason_if_unset(owner: str | None) -> Column:
        return (
            F.when(~is_true(is_nonzero_id(owner)), f"{owner} is not set")
            if owner
            else F.lit(None).cast("string")
        )

    source_rules = [
        (F.col("src") == name, reason_if_unset(source.owner))
        for name, source in table.sources.items()
        if source.owner
    ]
    return (
        case_when(source_rules, reason_if_unset(table.owner))
        if source_rules
        else reason_if_unset(table.owner)
    )


def _select_report_columns(
    df: DataFrame, table_name: str, source: str | None, is_loaded: bool
) -> DataFrame:
    """Select the columns that the load report aggregates. If ``source`` is None, the ``src`` column is used."""
    return project(
        df,
        tablename=F.lit(table_name),
        sourcename=F.lit(source) if source else "src",
        loaded=F.lit(is_loaded),
        deleted=(
            ~is_not_deleted()
            if is_loaded and "deleteflag" in df.columns
            else F.lit(False)
        ),
    )


def _split_table_by_destination(
    snapshot: Snapshot, name: str, folder: str, scratch: ScratchSpace
) -> list[Callable[[], DataFrame]]:
    """Partition an input table by destination in a single scan, and return the steps that publish the partitions."""
    spark = snapshot.spark
    table = TABLES[name]
    raw_df = snapshot.stored(name)
    staging_dir = scratch.new_path()
    src = (
        F.when(F.col("src").isin(*table.sources), F.col("src")).otherwise(_UNDECLARED)
        if table.sources
        else name
    )
    destination = F.when(_quarantine_reason(table).isNotNull(), _QUARANTINE).otherwise(
        src
    )
    raw_df.withColumn("destination", destination).write.partitionBy(
        "destination"
    ).parquet(staging_dir)
    table_dir = f"{folder}/tables/{name}"
    raw_columns = {column.lower() for column in raw_df.columns}

    def read_partition(partition: str) -> DataFrame:
        path = f"{staging_dir}/destination={partition}"
        return spark.read.schema(raw_df.schema).parquet(
            *[path] * is_directory(spark, path)
        )

    def write_quarantine() -> DataFrame:
        rejected_df = read_partition(_QUARANTINE).withColumn(
            "quarantine_reason", _quarantine_reason(table)
        )
        written_df = write_table(rejected_df, f"{folder}/quarantine/{name}")
        return _select_report_columns(
            written_df, name, None if table.sources else name, False
        )

    def write_full_table() -> DataFrame:
        path = f"{staging_dir}/destination={name}"
        publish(
            spark,
            table_dir,
            (
                partial(scratch.keep, path)
                if is_directory(spark, path)
                else read_partition(name).write.parquet
            ),
        )
        return _select_report_columns(
            read_table(spark, table_dir, raw_df.schema), name, name, True
        )

    def write_source(source: str) -> DataFrame:
        source_df = read_partition(source).select(
            *[column for column in table.columns_of(source) if column in raw_columns]
        )
        return _select_report_columns(
            write_table(source_df, f"{table_dir}/{source}"), name, source, True
        )

    def write_undeclared() -> DataFrame:
        # Sources not yet declared in the schemas keep all columns, so no data is lost.
        return _select_report_columns(
            write_table(
                read_partition(_UNDECLARED), f"{table_dir}/{_UNDECLARED}", ["src"]
            ),
            name,
            None,
            True,
        )

    steps = (
        [*(partial(write_source, source) for source in table.sources), write_undeclared]
        if table.sources
        else [write_full_table]
    )
    return [*steps, write_quarantine] if table.owner else steps


def source_load(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None
) -> DataFrame:
    """Write ``tables/<table>[/<source>]`` and ``quarantine/<table>``, and return row counts per source.

    All schemas are validated before anything is written. A row is quarantined if its owner ID is not set.
    A rerun republishes every table, including those that are now empty, and so overwrites the entire output.
    """
    snapshot = open_snapshot(spark, source)
    run_concurrently(
        spark, [partial(snapshot.stored, name) for name in DATABASE_TABLES]
    )
    folder = resolve_output_dir(spark, output, "source_load")
    with ScratchSpace(spark, under=folder) as scratch:
        steps = run_concurrently(
            spark,
            [
                partial(_split_table_by_destination, snapshot, name, folder, scratch)
                for name in DATABASE_TABLES
            ],
        )
        report_dfs = run_concurrently(spark, chain.from_iterable(steps))
    return (
        reduce(DataFrame.union, report_dfs)
        .groupBy("tablename", "sourcename")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if("loaded").alias("rows_loaded"),
            F.count_if(~F.col("loaded")).alias("rows_quarantined"),
            F.count_if("deleted").alias("rows_deleted"),
        )
    )


def open_loaded_snapshot(spark: SparkSession, output: str) -> Snapshot:
    """Open the tables that ``source_load`` wrote under ``output``. Jobs then scan only the sources they use."""
    folder = f"{resolve_output_dir(spark, output, 'source_load')}/tables"

    def read(name: str) -> DataFrame:
        table = TABLES[name]
        read_path = partial(read_table, spark, schema=TABLES[name].schema)
        if not table.sources:
            return read_path(f"{folder}/{name}")
        source_dfs = [
            read_path(f"{folder}/{name}/{src}").withColumn("src", F.lit(src))
            for src in table.sources
        ]
        return reduce(
            DataFrame.unionByName,
            [*source_dfs, read_path(f"{folder}/{name}/{_UNDECLARED}")],
        )

    return Snapshot(spark, read, folder)
