"""Insurance coverage periods and validation of claim carriers against the policy in force."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import prevent_inlining, case_when, is_true, project
from chartloom.functions.dates import is_valid_date, text_date
from chartloom.functions.json_values import json_object
from chartloom.functions.numbers import null_to_zero
from chartloom.functions.records import (
    DEFAULT_DISPLAY_ORDER,
    is_nonzero_id,
    filter_not_deleted,
    filter_not_deleted_strict,
    is_completed_visit,
)
from chartloom.operators.intervals import merge_intervals, with_event_days
from chartloom.operators.joins import lookup_summary
from chartloom.operators.sizing import repartition_for_parallelism
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot


def get_policy_periods(snapshot: Snapshot) -> DataFrame:
    """Return patient policies that pass the strict soft-delete filter and cover at least one day.

    Coverage runs from ``starts`` to ``ends``; a null ``ends`` means the policy is open-ended.
    """
    policies = filter_not_deleted_strict(snapshot["insurancedetail"]).filter(
        is_nonzero_id("pid")
    )
    period = prevent_inlining(
        json_object(starts=text_date("startdate"), ends=text_date("enddate"))
    )
    periods = project(
        repartition_for_parallelism(policies, "id").withColumn("period", period),
        "id insid seqno period.*",
        patientid="pid",
    )
    return periods.filter("starts <= coalesce(ends, starts)")


def coverage_spans(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Merge each patient's overlapping and adjacent policies into coverage spans and report the gaps between them."""
    spans = merge_intervals(
        get_policy_periods(open_snapshot(spark, source)),
        ["patientid"],
        "starts",
        "ends",
        reach_days=1,
    )
    return spans.withColumnsRenamed(
        {"first_day": "span_start", "last_day": "span_end", "intervals": "policies"}
    )


def coverage_on_service_date(
    spark: SparkSession, source: SnapshotOrFolder
) -> DataFrame:
    """Find the policy in force on the date of each completed visit and check the claim's carrier against it.

    Policies are ranked by lowest sequence number, then latest start date, then lowest id. Coverage is computed
    once per patient and visit date, which avoids a many-to-many join between visits and policies.
    """
    snapshot = open_snapshot(spark, source)
    completed_visits = filter_not_deleted(snapshot["enc"]).filter(
        is_valid_date("encdate") & is_completed_visit()
    )
    visits = project(
        completed_visits, "encounterid patientid claiminsid", day=F.to_date("encdate")
    )
    policy_sort_key = json_object(
        rank=F.when(F.col("seqno") >= 1, F.col("seqno")).otherwise(
            DEFAULT_DISPLAY_ORDER
        ),
        age=-F.unix_date("starts"),
        policyid="id",
        insid="insid",
    )
    join_keys = ["patientid", "day"]
    daily_coverage = (
        with_event_days(
            get_policy_periods(snapshot), visits, ["patientid"], "starts", "ends"
        )
        .groupBy("patientid", "insid", "days")
        .agg(F.count("*").alias("policies"), F.min(policy_sort_key).alias("best"))
        .withColumn("day", F.explode("days"))
        .groupBy(*join_keys)
        .agg(
            F.sum("policies").alias("policies"),
            F.min("best").alias("best"),
            F.collect_set("insid").alias("carriers"),
        )
    )
    visits_with_coverage = lookup_summary(
        visits,
        daily_coverage,
        join_keys,
        join_keys,
        "policies carriers best.policyid best.insid",
    )
    claim_carrier = F.col("claiminsid")
    outcome = case_when(
        [
            (F.isnull("policies"), "uninsured"),
            (~is_true(is_nonzero_id(claim_carrier)), "no_claim"),
            (claim_carrier == F.col("insid"), "agrees"),
            (F.array_contains("carriers", claim_carrier), "other_policy"),
        ],
        "not_on_file",
    )
    return project(
        visits_with_coverage.withColumn("outcome", outcome).withColumn(
            "policies", null_to_zero("policies")
        ),
        "encounterid policies policyid insid outcome",
    )
