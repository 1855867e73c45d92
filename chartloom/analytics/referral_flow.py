"""Referral follow-through and referral network ranking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.defaults import AS_OF
from chartloom.functions.columns import case_when, alias_columns, project
from chartloom.functions.dates import date_literal, first_valid_date, is_valid_date
from chartloom.functions.records import (
    is_nonzero_id,
    filter_not_deleted,
    is_completed_visit,
)
from chartloom.operators.graphs import page_rank
from chartloom.operators.intervals import with_event_stats
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot


def referral_follow_through(
    spark: SparkSession,
    source: SnapshotOrFolder,
    as_of: date = AS_OF,
    default_days: int = 90,
) -> DataFrame:
    """Check whether each referred patient was seen by the receiving doctor while the referral was valid.

    A referral without a valid end date expires after ``default_days``. ``outcome`` is 'seen', 'waiting' or 'lapsed'.
    """
    snapshot = open_snapshot(spark, source)
    valid_referrals = filter_not_deleted(snapshot["referral"]).filter(
        is_nonzero_id("patientid") & is_nonzero_id("refto") & is_valid_date("logdate")
    )
    referrals = project(
        valid_referrals,
        "id patientid",
        doctorid="refto",
        opens=F.to_date("logdate"),
        closes=F.coalesce(
            first_valid_date("refenddate"),
            F.date_add(F.to_date("logdate"), default_days),
        ),
    )
    completed_visits = (
        filter_not_deleted(snapshot["enc"])
        .filter(is_completed_visit() & is_valid_date("encdate"))
        .withColumn("day", F.to_date("encdate"))
    )
    is_open = F.col("closes") >= date_literal(as_of)
    return project(
        with_event_stats(
            referrals,
            completed_visits,
            ["patientid", "doctorid"],
            "opens",
            "closes",
            "encounterid",
        ),
        referralid="id",
        visits="events",
        first_encounterid="first_event",
        days_to_visit=F.datediff("first_day", "opens"),
        outcome=case_when(
            [(F.col("events") > 0, "seen"), (is_open, "waiting")], "lapsed"
        ),
    )


def referral_network_rank(
    spark: SparkSession,
    source: SnapshotOrFolder,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Rank doctors by weighted PageRank over the referral graph, with counts of referrals sent and received."""
    referrals = filter_not_deleted(open_snapshot(spark, source)["referral"]).filter(
        is_nonzero_id("reffrom") & is_nonzero_id("refto")
    )
    edges = (
        referrals.filter("reffrom <> refto")
        .groupBy(*alias_columns(a="reffrom", b="refto"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF(
        "doctorid", "sent", "received", "score"
    )
