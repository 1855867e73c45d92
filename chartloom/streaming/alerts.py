"""Alerts for abnormal lab values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.analytics.lab_results import ABNORMAL_FLAGS, CRITICAL_FLAGS
from chartloom.functions.columns import project
from chartloom.functions.records import first_nonzero_id, filter_not_deleted
from chartloom.functions.text import normalize_code, null_to_empty
from chartloom.operators.joins import lookup_required, lookup_unique
from chartloom.operators.sizing import broadcast_if_small
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage
from chartloom.streaming.boards import refresh_dashboard
from chartloom.streaming.runner import BACKLOG_BATCHES, read_table_stream


def detect_abnormal_values(lab_values: DataFrame) -> DataFrame:
    """Emit each distinct abnormal value per order and test the first time it is seen."""
    return (
        project(
            lab_values,
            "reportid",
            testid="propid",
            flag=normalize_code("flag"),
            valuetext=F.trim(null_to_empty("propvalue")),
        )
        .filter(
            F.isnotnull("reportid")
            & F.isnotnull("testid")
            & F.col("flag").isin(*ABNORMAL_FLAGS)
        )
        .dropDuplicates()
    )


def get_alert_recipients(snapshot: Snapshot) -> DataFrame:
    """Return the patient and the doctor to alert for each non-deleted order.

    The recipient is the ordering doctor, falling back to the encounter's doctor.
    """
    orders = lookup_required(
        filter_not_deleted(snapshot["labdata"]),
        filter_not_deleted(snapshot["enc"]),
        "encounterid",
        "encounterid",
        "patientid doctorid",
    )
    return project(
        orders,
        "reportid patientid",
        doctorid=F.coalesce(first_nonzero_id("ordphyid"), "doctorid"),
    )


def stream_abnormal_results(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Stream lab values into an alert log and return it. Duplicates raise no new alert, but corrected values do."""
    snapshot = open_snapshot(spark, source)
    output_dir = resolve_output_dir(spark, output, "stream_abnormal_results")
    abnormal_values = detect_abnormal_values(
        read_table_stream(
            snapshot,
            "labdatadetail",
            "reportid propid propvalue flag",
            output_dir,
            batches,
        )
    )
    recipients = stage(get_alert_recipients(snapshot))

    def enrich_alerts(batch_df: DataFrame) -> DataFrame:
        batch_recipients = recipients.join(
            broadcast_if_small(batch_df.select("reportid").distinct()),
            "reportid",
            "left_semi",
        )
        alerts = lookup_unique(
            batch_df,
            batch_recipients,
            "reportid",
            "reportid",
            "patientid doctorid",
            known=F.lit(True),
        )
        return (
            alerts.filter("known")
            .drop("known")
            .withColumn("critical", F.col("flag").isin(*CRITICAL_FLAGS))
        )

    # Alerts are immutable, so each batch directory of the stored table holds exactly that batch's new alerts.
    return refresh_dashboard(
        abnormal_values, abnormal_values.columns, output_dir, enrich_alerts
    )
