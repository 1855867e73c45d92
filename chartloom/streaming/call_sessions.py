"""Sessionization of telephone tickets by the staff member who handled them.

Spark's ``session_window`` either needs a watermark, which drops late tickets, or rewrites all sessions in every
batch. Here the sessions table serves as the state: each batch is merged in, and only the affected sessions change.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chartloom.functions.columns import is_true, alias_columns, project
from chartloom.functions.dates import is_valid_date
from chartloom.functions.records import is_nonzero_id, filter_not_deleted
from chartloom.operators.joins import filter_by_keys
from chartloom.sources.keyed_table import KeyedTable
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir
from chartloom.streaming.runner import (
    BACKLOG_BATCHES,
    run_available_now,
    read_table_stream,
    build_update_writer,
)

SESSION_GAP_MINUTES = 30

_SESSION_SCHEMA = "userid bigint, session_start timestamp_ntz, session_end timestamp_ntz, tickets bigint, urgent bigint"


def merge_tickets(
    sessions: KeyedTable, gap_minutes: int, tickets: DataFrame, batch: int
) -> None:
    """Merge a batch of tickets into the stored sessions. A late ticket may extend a session or merge several.

    A user's tickets in the same tumbling window of ``gap_minutes`` always share a session, so they are pre-aggregated
    into a partial session. Each user then has at most one partial and one stored session per window, regardless of
    call volume.
    """
    partial_sessions = (
        tickets.groupBy("userid", F.window("logdate", f"{gap_minutes} minutes"))
        .agg(
            *alias_columns(
                session_start=F.min("logdate"),
                session_end=F.max("logdate"),
                tickets=F.count("*"),
                urgent=F.count_if(F.col("priority") > 0),
            )
        )
        .drop("window")
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    may_overlap_batch = (
        F.col("session_end") + gap >= tickets.agg(F.min("logdate")).scalar()
    )
    stored_sessions = filter_by_keys(
        sessions.read(since=may_overlap_batch), "userid", tickets.select("userid")
    )
    intervals = partial_sessions.withColumn("stored", F.lit(False)).unionByName(
        stored_sessions.withColumn("stored", F.lit(True))
    )

    user_window = Window.partitionBy("userid").orderBy("session_start", "stored")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        intervals.withColumn(
            "opens", ~is_true(F.col("session_start") <= max_previous_end + gap)
        )
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("userid", "session")
        .agg(
            *alias_columns(
                begins=F.min("session_start"),
                session_end=F.max("session_end"),
                tickets=F.sum("tickets"),
                urgent=F.sum("urgent"),
                absorbed=F.collect_list(
                    F.when(F.col("stored"), F.col("session_start"))
                ),
                untouched=F.every("stored"),
            )
        )
    )
    # Emit an upsert keyed by the merged session's start, plus a delete for each stored session it supersedes.
    session_starts = F.explode(F.array_union(F.array("begins"), "absorbed"))
    changes = project(
        merged.filter("NOT untouched"),
        "userid begins session_end tickets urgent",
        session_start=session_starts,
    )
    sessions.upsert(changes, batch, delete_where="session_start <> begins")


def build_call_sessions(
    tickets: DataFrame, output_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> tuple[KeyedTable, DataStreamWriter]:
    """Return the sessions table under ``output_dir`` and the writer that merges a ticket stream into it."""
    schema = StructType.fromDDL(_SESSION_SCHEMA)
    sessions = KeyedTable(
        tickets.sparkSession,
        f"{output_dir}/sessions",
        schema,
        ["userid", "session_start"],
    )
    valid_tickets = (
        filter_not_deleted(tickets)
        .filter(is_nonzero_id("userid") & is_valid_date("logdate"))
        .select("userid", "logdate", "priority")
    )
    return sessions, build_update_writer(
        valid_tickets, output_dir, partial(merge_tickets, sessions, gap_minutes)
    )


def stream_call_sessions(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Stream tickets into per-user sessions and return them. Inactivity longer than ``gap_minutes`` ends a session."""
    snapshot = open_snapshot(spark, source)
    output_dir = resolve_output_dir(spark, output, "stream_call_sessions")
    snapshot.require("telenc", "logdate")
    tickets = read_table_stream(
        snapshot, "telenc", "id userid logdate priority deleteflag", output_dir, batches
    )
    sessions, writer = build_call_sessions(tickets, output_dir, gap_minutes)
    run_available_now(writer)
    return sessions.read()
