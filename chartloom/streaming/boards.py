"""Live dashboards: streaming aggregates whose changed rows are upserted into a table after every micro-batch.

The aggregates are order-independent, so results do not depend on arrival order or batch boundaries.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartloom.analytics.scheduling import (
    OPENING_KEY_COLUMNS,
    get_bookings_with_opening_keys,
    openings,
)
from chartloom.defaults import SCHEDULE_END, SCHEDULE_START
from chartloom.extracts.slots import occupancy_status
from chartloom.functions.columns import alias_columns, project
from chartloom.functions.dates import format_second_of_day
from chartloom.functions.numbers import null_to_zero
from chartloom.functions.records import is_nonzero_id
from chartloom.operators.sizing import broadcast_if_small
from chartloom.payloads.captures import with_rejection_reason
from chartloom.sources.keyed_table import KeyedTable
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import ScratchSpace, resolve_output_dir, stage
from chartloom.streaming.runner import (
    BACKLOG_BATCHES,
    run_available_now,
    read_table_stream,
    build_update_writer,
)

Enrichment = Callable[[DataFrame], DataFrame]


def build_dashboard(
    aggregate: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    enrich: Enrichment | None = None,
) -> tuple[KeyedTable, DataStreamWriter]:
    """Return the table under ``output_dir`` and the writer that keeps it in sync with a streaming ``aggregate``.

    Joins with static tables belong in ``enrich``. It runs as a batch job on each micro-batch's materialized changes,
    so it can check their size and detect hot keys.
    """
    spark = aggregate.sparkSession
    empty_df = spark.read.schema(aggregate.schema).parquet()
    table = KeyedTable(
        spark,
        f"{output_dir}/board",
        (enrich(empty_df) if enrich else empty_df).schema,
        keys,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch():
            # This batch was already written before a restart. Evaluate it anyway, because Spark commits a
            # batch's state only once all its rows have been computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with ScratchSpace(spark) as scratch:
            table.upsert(
                enrich(scratch.stage(batch_df)) if enrich else batch_df, batch_id
            )

    return table, build_update_writer(aggregate, output_dir, upsert_batch)


def refresh_dashboard(
    aggregate: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    enrich: Enrichment | None = None,
) -> DataFrame:
    """Process all available input and return the updated dashboard."""
    table, writer = build_dashboard(aggregate, keys, output_dir, enrich)
    run_available_now(writer)
    return table.read()


def aggregate_visit_status(status_log: DataFrame) -> DataFrame:
    """Return each visit's latest status, number of status changes and time of first change."""
    latest = F.max(F.struct("logdate", "utclogdate", "id", "status"))
    return (
        status_log.filter(is_nonzero_id("encounterid"))
        .groupBy("encounterid")
        .agg(
            *alias_columns(
                latest=latest, changes=F.count("*"), first_logdate=F.min("logdate")
            )
        )
        .transform(
            project,
            "encounterid latest.status latest.logdate latest.utclogdate changes first_logdate",
        )
    )


def aggregate_bookings(encounters: DataFrame, start: date, end: date) -> DataFrame:
    """Return the booking count and lowest encounter ID per doctor, day, start time and visit type."""
    aggregations = alias_columns(
        bookedcount=F.count("*"), first_encounterid=F.min("encounterid")
    )
    return (
        get_bookings_with_opening_keys(encounters, start, end)
        .groupBy(*OPENING_KEY_COLUMNS)
        .agg(*aggregations)
    )


def slot_occupancy(scheduled: DataFrame, loads: DataFrame) -> DataFrame:
    """Join the booking counts in ``loads`` to the ``scheduled`` openings, adding capacity and occupancy status."""
    return project(
        broadcast_if_small(loads)
        .join(scheduled, OPENING_KEY_COLUMNS)
        .withColumn("starttime", format_second_of_day("startsecond")),
        "doctorid slotdate starttime visittype capacity bookedcount first_encounterid",
        slotstatus=occupancy_status("bookedcount", "capacity"),
    )


def aggregate_capture_health(payloads: DataFrame, period: str = "6 hours") -> DataFrame:
    """Count valid and invalid captures per resource and time window.

    The payload column is validated and dropped before any shuffle.
    """
    captures = project(
        with_rejection_reason(payloads.filter("capturedat IS NOT NULL")),
        "captureid resource capturedat",
        sound=F.isnull("reason"),
        size=null_to_zero(F.octet_length("payload")),
    ).dropDuplicates(["captureid"])
    aggregations = alias_columns(
        captures=F.count("*"),
        sound=F.count_if("sound"),
        broken=F.count_if(~F.col("sound")),
        payload_bytes=F.sum("size"),
    )
    return (
        captures.groupBy("resource", F.window("capturedat", period).alias("period"))
        .agg(*aggregations)
        .selectExpr(
            "resource",
            "period.start AS period_start",
            "captures",
            "sound",
            "broken",
            "payload_bytes",
        )
    )


def stream_visit_status(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Stream the status log into a dashboard of each visit's current status and return it."""
    snapshot = open_snapshot(spark, source)
    output_dir = resolve_output_dir(spark, output, "stream_visit_status")
    snapshot.require("encstatushistory", "status")
    status_log = read_table_stream(
        snapshot,
        "encstatushistory",
        "id encounterid status logdate utclogdate",
        output_dir,
        batches,
    )
    return refresh_dashboard(
        aggregate_visit_status(status_log), ["encounterid"], output_dir
    )


def stream_slot_occupancy(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    start: date = SCHEDULE_START,
    end: date = SCHEDULE_END,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Stream bookings into a dashboard of occupancy per scheduled opening and return it."""
    snapshot = open_snapshot(spark, source)
    output_dir = resolve_output_dir(spark, output, "stream_slot_occupancy")
    encounters = read_table_stream(
        snapshot,
        "enc",
        "encounterid doctorid encdate starttime visittype status deleteflag",
        output_dir,
        batches,
    )
    enrich = partial(
        slot_occupancy, stage(openings(snapshot["schedule_rules"], start, end))
    )
    keys = ["doctorid", "slotdate", "starttime", "visittype"]
    return refresh_dashboard(
        aggregate_bookings(encounters, start, end), keys, output_dir, enrich
    )


def stream_capture_health(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Stream API captures into a dashboard of valid and invalid responses per six-hour window and return it."""
    snapshot = open_snapshot(spark, source)
    output_dir = resolve_output_dir(spark, output, "stream_capture_health")
    columns = (
        "captureid resource patientid policyid encounterid recordid capturedat payload"
    )
    payloads = read_table_stream(snapshot, "api_payloads", columns, output_dir, batches)
    return refresh_dashboard(
        aggregate_capture_health(payloads), ["resource", "period_start"], output_dir
    )
