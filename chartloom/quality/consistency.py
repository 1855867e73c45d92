"""Consistency checks for conflicting rows that make an extract ambiguous or misleading."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.analytics.insurance import get_policy_periods
from chartloom.defaults import SCHEDULE_END, SCHEDULE_START
from chartloom.extracts.slots import generate_offered_slots
from chartloom.functions.columns import alias_columns
from chartloom.functions.dates import format_second_of_day, is_valid_date
from chartloom.functions.numbers import null_to_zero
from chartloom.functions.records import filter_not_deleted, is_completed_visit
from chartloom.functions.text import normalize_code
from chartloom.operators.intervals import compute_overlap_depths
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot

# Visit timestamp columns in their required chronological order.
_VISIT_TIME_COLUMNS = ("arrivedtime", "timein", "timeout", "deptime")


def primary_policy_conflicts(
    spark: SparkSession, source: SnapshotOrFolder
) -> DataFrame:
    """Find the periods in which a patient has overlapping primary policies, making the primary insurer ambiguous.

    A new period begins whenever the number of ``policies`` changes; ``last_day`` is null for an open-ended period.
    """
    primary_policies = get_policy_periods(open_snapshot(spark, source)).filter(
        "seqno = 1"
    )
    periods = compute_overlap_depths(primary_policies, ["patientid"], "starts", "ends")
    return periods.filter("intervals > 1").withColumnRenamed("intervals", "policies")


def schedule_rule_conflicts(
    spark: SparkSession,
    source: SnapshotOrFolder,
    start: date = SCHEDULE_START,
    end: date = SCHEDULE_END,
) -> DataFrame:
    """Find weekly times for which schedule rules generate multiple slots, each showing the same bookings.

    Returns one row per doctor, weekday (Monday is 1), start time and visit type. ``surplus_places`` is the capacity
    that the slot extract shows beyond the largest of the conflicting slots, summed over all affected ``days``.
    """
    rules = open_snapshot(spark, source)["schedule_rules"].filter(
        "userid IS NOT NULL AND starttime IS NOT NULL"
    )
    capacity = F.greatest("totalvisits", F.lit(0))
    weekly_keys = alias_columns(
        weekday=F.weekday("slotdate") + 1, starttime=format_second_of_day("startsecond")
    )
    return (
        generate_offered_slots(rules, start, end)
        .groupBy(
            "doctorid",
            "slotdate",
            "startsecond",
            normalize_code("visittype").alias("visittype"),
        )
        .agg(
            *alias_columns(
                slots=F.count("*"), surplus=F.sum(capacity) - F.max(capacity)
            )
        )
        .filter("slots > 1")
        .groupBy("doctorid", *weekly_keys, "visittype")
        .agg(
            *alias_columns(
                days=F.count("*"),
                first_day=F.min("slotdate"),
                last_day=F.max("slotdate"),
                most_slots=F.max("slots"),
                surplus_places=F.sum("surplus"),
            )
        )
    )


def visit_time_audit(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Count, per facility, the completed visits with missing or out-of-order check-in and check-out times.

    The counts indicate how reliable the facility's wait times and visit durations are.
    """
    missing_counts = {
        f"no_{time}": F.count("*") - F.count_if(is_valid_date(time))
        for time in _VISIT_TIME_COLUMNS
    }
    out_of_order_counts = {
        f"{later}_before_{earlier}": F.count_if(
            is_valid_date(later) & (F.col(later) < F.col(earlier))
        )
        for earlier, later in pairwise(_VISIT_TIME_COLUMNS)
    }
    is_ordered = F.expr(
        " AND ".join(
            f"{earlier} <= {later}" for earlier, later in pairwise(_VISIT_TIME_COLUMNS)
        )
    )
    usable_count = F.count_if(is_valid_date(_VISIT_TIME_COLUMNS[0]) & is_ordered)
    return (
        filter_not_deleted(open_snapshot(spark, source)["enc"])
        .filter(is_completed_visit())
        .groupBy(null_to_zero("facilityid").alias("facilityid"))
        .agg(
            *alias_columns(
                visits=F.count("*"),
                usable=usable_count,
                **missing_counts,
                **out_of_order_counts,
            )
        )
    )
