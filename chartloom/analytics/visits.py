"""Visit volumes, patient flow and waiting times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, alias_columns, project
from chartloom.functions.dates import is_valid_date, format_iso_month
from chartloom.functions.numbers import null_to_zero
from chartloom.functions.records import (
    first_nonzero_id,
    is_cancelled,
    is_nonzero_id,
    filter_not_deleted,
    is_no_show,
    is_completed_visit,
)
from chartloom.functions.text import normalize_code, has_text
from chartloom.operators.sequencing import with_ordinal
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot

# 2**14 registers: 16 KiB per sketch, for a relative standard error of 0.8%.
_HLL_BITS = 14

# Accuracy for percentile_approx: the relative rank error is bounded by 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes between two wall-clock timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end) / 60_000_000


def visit_status_durations(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Compute how long each visit spent in each status.

    Consecutive rows with the same status are merged into one interval. A visit's last interval is open-ended.
    """
    snapshot = open_snapshot(spark, source)
    snapshot.require("encstatushistory", "status")
    status_history = snapshot["encstatushistory"]
    valid_history = status_history.filter(
        is_nonzero_id("encounterid") & is_valid_date("logdate") & has_text("status")
    )
    status_events = project(
        valid_history,
        "encounterid id",
        status=normalize_code("status"),
        started="logdate",
    )
    partition_keys = ["encounterid"]
    sort_keys = ["started", "id"]
    transitions = with_ordinal(
        status_events, partition_keys, sort_keys, previous={"before": "status"}
    ).filter("status IS DISTINCT FROM before")
    intervals = with_ordinal(
        transitions.drop("ordinal", "before"),
        partition_keys,
        sort_keys,
        following={"ended": "started"},
    )
    duration_seconds = F.timestamp_diff("SECOND", "started", "ended")
    return project(
        intervals,
        "encounterid ordinal status started ended",
        duration_seconds=duration_seconds,
    )


def visit_volume_rollup(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Roll up visits, exact distinct patients, no-shows and cancellations by month, facility and visit type.

    ``depth`` is the number of dimensions a row is grouped by; depth 0 is the grand total.
    """
    visits = project(
        filter_not_deleted(open_snapshot(spark, source)["enc"]).filter(
            is_valid_date("encdate")
        ),
        visitmonth=F.trunc(F.to_date("encdate"), "month"),
        facilityid=null_to_zero("facilityid"),
        visittype=normalize_code("visittype"),
        patientid=first_nonzero_id("patientid"),
        seen=is_completed_visit(),
        missed=is_no_show(),
        cancelled=is_cancelled(),
    )
    dimensions = ["visitmonth", "facilityid", "visittype"]
    totals = visits.rollup(*dimensions).agg(
        *alias_columns(
            depth=len(dimensions) - F.bit_count(F.grouping_id()),
            visits=F.count("*"),
            patients=F.count_distinct("patientid"),
            seen=F.count_if("seen"),
            noshows=F.count_if("missed"),
            cancelled=F.count_if("cancelled"),
        )
    )
    return project(
        totals.withColumn("visitmonth", format_iso_month("visitmonth")),
        "depth visitmonth facilityid visittype visits patients seen noshows cancelled",
        noshow_rate=F.try_divide("noshows", F.col("seen") + F.col("noshows")),
    )


def approx_active_patients(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Estimate each facility's distinct patients seen per month and over the trailing twelve months.

    Visits are scanned once to build a HyperLogLog sketch per facility and month. The twelve-month estimate is
    computed from the union of the monthly sketches.
    """
    completed_visits = filter_not_deleted(open_snapshot(spark, source)["enc"]).filter(
        is_completed_visit() & is_valid_date("encdate") & is_nonzero_id("patientid")
    )
    monthly_sketches = (
        project(
            completed_visits,
            "patientid",
            facilityid=null_to_zero("facilityid"),
            month=F.trunc(F.to_date("encdate"), "month"),
        )
        .groupBy("facilityid", "month")
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("patientid", _HLL_BITS).alias("patients"),
        )
    )
    trailing_year_window = (
        Window.partitionBy("facilityid")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(-11, 0)
    )
    return project(
        monthly_sketches,
        "facilityid",
        visitmonth=format_iso_month("month"),
        visits="visits",
        month_patients=F.hll_sketch_estimate("patients"),
        year_patients=F.hll_sketch_estimate(
            F.hll_union_agg("patients").over(trailing_year_window)
        ),
    )


def approx_wait_percentiles(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Estimate the median, 90th and 99th percentile wait time in minutes, per facility and arrival hour."""
    valid_visits = (
        filter_not_deleted(open_snapshot(spark, source)["enc"])
        .filter(is_valid_date("arrivedtime"))
        .filter("timein >= arrivedtime")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    wait_percentiles = F.percentile_approx(
        minutes_between("arrivedtime", "timein"),
        list(quantiles.values()),
        _PERCENTILE_ACCURACY,
    )
    grouped_visits = valid_visits.groupBy(
        *alias_columns(
            facilityid=null_to_zero("facilityid"), arrival_hour=F.hour("arrivedtime")
        )
    )
    return project(
        grouped_visits.agg(
            F.count("*").alias("visits"), wait_percentiles.alias("waits")
        ),
        "facilityid arrival_hour visits",
        **{name: F.col("waits")[index] for index, name in enumerate(quantiles)},
    )
