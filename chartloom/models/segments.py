"""Segment patients by care utilisation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.analytics.population import live_patients, patient_orders
from chartloom.concurrency import run_concurrently
from chartloom.functions.columns import alias_columns, project
from chartloom.functions.records import (
    filter_not_deleted,
    is_no_show,
    is_completed_visit,
)
from chartloom.operators.pivot import count_outcomes
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage

_FEATURE_COLUMNS = ["visits", "noshows", "prescriptions", "lab_orders"]

# k-means converges to a local optimum, so fit it with several seeds and keep the lowest-cost model.
_NUM_RESTARTS = 4


def compute_care_utilisation(snapshot: Snapshot) -> DataFrame:
    """Count each live patient's visits, no-shows, prescriptions and lab orders across non-deleted encounters."""
    attendance = alias_columns(
        visits=F.count_if(is_completed_visit()), noshows=F.count_if(is_no_show())
    )
    order_counts = count_outcomes(
        patient_orders(snapshot),
        ["patientid"],
        "kind",
        {"rx": "prescriptions", "lab": "lab_orders"},
    )
    return (
        project(live_patients(snapshot), patientid="uid")
        .join(
            filter_not_deleted(snapshot["enc"]).groupBy("patientid").agg(*attendance),
            "patientid",
            "left",
        )
        .join(order_counts, "patientid", "left")
        .fillna(0)
    )


def _with_feature_vector(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, _FEATURE_COLUMNS)))
    )


def patient_segments(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    segments: int = 6,
) -> DataFrame:
    """Cluster patients on their log-transformed utilisation counts, and write each segment's size and means.

    Patients with identical counts are aggregated into one weighted point, so the training set stays small at any scale.
    """
    patients = stage(compute_care_utilisation(open_snapshot(spark, source)))
    points = _with_feature_vector(stage(patients.groupBy(*_FEATURE_COLUMNS).count()))
    if points.isEmpty():
        segmented = patients.withColumn("segment", F.lit(0))
    else:
        estimators = [
            KMeans(
                k=segments,
                seed=seed,
                maxIter=100,
                tol=1e-3,
                weightCol="count",
                predictionCol="segment",
            )
            for seed in range(_NUM_RESTARTS)
        ]
        models = run_concurrently(
            spark, [lambda kmeans=kmeans: kmeans.fit(points) for kmeans in estimators]
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        segmented = best_model.transform(_with_feature_vector(patients)).drop(
            "features"
        )
    means = {f"mean_{name}": F.avg(name) for name in _FEATURE_COLUMNS}
    centroid = {f"mean_log_{name}": F.avg(F.log1p(name)) for name in _FEATURE_COLUMNS}
    profile = segmented.groupBy("segment").agg(
        *alias_columns(patients=F.count("*"), **means, **centroid)
    )
    write_table(
        profile, f"{resolve_output_dir(spark, output, 'patient_segments')}/segments"
    )
    return segmented
