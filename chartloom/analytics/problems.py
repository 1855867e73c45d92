"""Comorbidity analysis based on co-occurrence in patient problem lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.functions.records import is_nonzero_id, filter_not_deleted
from chartloom.operators.cooccurrence import count_item_pairs
from chartloom.operators.joins import lookup_summary
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import stage


def get_active_problems(snapshot: Snapshot) -> DataFrame:
    """Return distinct ``(patientid, itemid)`` pairs for non-deleted, active, coded problems."""
    active_problems = filter_not_deleted(snapshot["problemlist"]).filter(
        "inactiveflag IS NULL OR inactiveflag = 0"
    )
    return (
        active_problems.filter(is_nonzero_id("patientid") & (F.col("itemid") > 0))
        .select("patientid", "itemid")
        .distinct()
    )


def comorbidity_pairs(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Count the patients with each co-occurring pair of active coded problems.

    ``lift`` is the ratio of observed co-occurrence to that expected if the two problems were independent.
    """
    problems = stage(get_active_problems(open_snapshot(spark, source)))
    prevalence = problems.groupBy("itemid").count()
    patient_count = problems.agg(F.count_distinct("patientid")).scalar()
    pairs = (
        count_item_pairs(problems, "patientid", "itemid")
        .withColumnRenamed("baskets", "patients_both")
        .transform(lookup_summary, prevalence, "item_a", "itemid", patients_a="count")
        .transform(lookup_summary, prevalence, "item_b", "itemid", patients_b="count")
    )
    lift = (
        F.col("patients_both").cast("double")
        * patient_count
        / (F.col("patients_a").cast("double") * F.col("patients_b"))
    )
    return project(
        pairs, "item_a item_b patients_both patients_a patients_b", lift=lift
    )
