"""Write a snapshot to a serving store for point lookups and date-range queries, and report its row counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import alias_columns, project
from chartloom.functions.records import first_nonzero_id
from chartloom.operators.joins import lookup
from chartloom.sources.schemas import TABLES
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir
from chartloom.sources.store import (
    ROW_GROUP_BYTES,
    Store,
    open_store,
    read_version,
    write_store,
)

DATABASE = "serving"

# The visitmonth value for rows without an encounter.
NO_VISIT_PARTITION = "none"


def count_by_source_and_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, encounters and patients of stored tables per source and ``visitmonth``.

    Rows are aggregated per encounter before the join, and per patient after it. Each step uses map-side partial
    aggregation, so the counts are exact and a skewed encounter or patient key shuffles only one row per task.
    Encounter rows already have a month and patient, so they are counted directly from the lookup side of the join.
    """

    def select_encounter_refs(name: str, df: DataFrame) -> DataFrame:
        encounter_id = (
            "encounterid"
            if "encounterid" in TABLES[name].required.names
            else F.lit(None).cast("long")
        )
        source = "src" if TABLES[name].sources else F.lit(name)
        return project(df, tablename=F.lit(name), sourcename=source, visit=encounter_id)

    group_keys = ["tablename", "sourcename", "visitmonth"]
    has_encounter_id = F.isnotnull("encounterid")
    visits = project(
        tables["enc"].filter(has_encounter_id),
        "encounterid visitmonth",
        patient=first_nonzero_id("patientid"),
    )
    # Repartition here so that the join and the window share one shuffle of the encounters.
    visits = visits.repartition("encounterid")
    remaining = {**tables, "enc": tables["enc"].filter(~has_encounter_id)}
    visit_counts = (
        reduce(
            DataFrame.union, map(select_encounter_refs, remaining, remaining.values())
        )
        .groupBy(*group_keys[:2], "visit")
        .count()
    )
    enriched_counts = lookup(
        visit_counts, visits, "visit", "encounterid", "visitmonth patient"
    )
    rows_per_id = F.count("*").over(Window.partitionBy("encounterid"))
    enc_counts = project(
        visits,
        "visitmonth patient",
        tablename=F.lit("enc"),
        sourcename=F.lit("enc"),
        count=rows_per_id,
    )
    return (
        enriched_counts.drop("visit")
        .unionByName(enc_counts)
        .groupBy(*group_keys, "patient")
        .agg(*alias_columns(row_count=F.sum("count"), encounters=F.count("visitmonth")))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                row_count=F.sum("row_count"),
                encounters=F.sum("encounters"),
                patients=F.count("patient"),
            )
        )
        .fillna({"visitmonth": NO_VISIT_PARTITION})
    )


def serving_store(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    database: str = DATABASE,
    buckets: int | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Store the snapshot so that key lookups and date-range queries avoid a full scan, and return monthly counts.

    Each source is written to the table ``<database>.<source>``, including deleted, duplicate and orphaned rows.
    The counts are computed from the written files. A row's ``visitmonth`` is that of its encounter, 'undated' if the
    encounter has no valid date, and 'none' if there is no encounter. A rerun overwrites the store.
    """
    folder = resolve_output_dir(spark, output, "serving_store")
    version = write_store(
        open_snapshot(spark, source), folder, buckets, row_group_bytes
    )
    open_store(spark, folder, database)
    return count_by_source_and_month(read_version(spark, version))


def open_serving_store(
    spark: SparkSession, output: str, database: str = DATABASE
) -> Store:
    """Open the store that ``serving_store`` wrote under ``output``, in this session or an earlier one."""
    return open_store(
        spark, resolve_output_dir(spark, output, "serving_store"), database
    )
