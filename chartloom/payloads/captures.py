"""Validate captured API responses and select the latest valid capture for each record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.concurrency import run_concurrently
from chartloom.functions.columns import prevent_inlining, case_when, project
from chartloom.functions.json_tokens import MIN_LENGTH_OVER_PARSER_LIMIT, top_level_keys
from chartloom.functions.json_values import (
    get_json_field,
    parse_for_lookup,
    with_strict_json,
)
from chartloom.functions.numbers import null_to_zero
from chartloom.operators.sizing import repartition_for_parallelism
from chartloom.sources.payload_files import (
    ARRAY_RESOURCES,
    RECORD_ID_COLUMNS,
    read_payload_files,
)
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import ScratchSpace, resolve_output_dir


def record_id() -> Column:
    """Return a capture's record ID from the ID column for its resource, defaulting to ``patientid``."""
    id_cases = [
        (F.col("resource") == resource, F.col(column))
        for resource, column in RECORD_ID_COLUMNS.items()
    ]
    return case_when(id_cases, F.col("patientid"))


def with_rejection_reason(payloads: DataFrame) -> DataFrame:
    """Add ``recordid`` and the rejection ``reason``, which is null for valid captures. Supports streaming DataFrames.

    Long payloads that Spark's parser rejects are revalidated with the tokenizer. Valid JSON of any size and depth
    is therefore accepted, malformed JSON is marked ``not_json``, and no payload can fail the job.
    """
    may_exceed_parser_limit = F.octet_length("payload") >= MIN_LENGTH_OVER_PARSER_LIMIT
    is_error = F.when(
        F.isnotnull("_value"), get_json_field("_value", "$.error").isNotNull()
    ).when(
        may_exceed_parser_limit, F.array_contains(top_level_keys("payload"), "error")
    )
    parsed_df = (
        with_strict_json(payloads, "_value", "payload")
        .withColumn("_is_error", prevent_inlining(is_error))
        .withColumns(
            {
                "recordid": record_id(),
                "_opening": F.regexp_substr("payload", F.lit(r"\S")),
            }
        )
    )
    reason = case_when(
        [
            (F.isnull("recordid"), "no_record"),
            (F.isnull("_opening"), "empty"),
            (F.isnull("_is_error"), "not_json"),
            (
                F.col("_opening")
                != F.when(F.col("resource").isin(ARRAY_RESOURCES), "[").otherwise("{"),
                "wrong_shape",
            ),
            (F.col("_is_error"), "error_reply"),
        ]
    )
    return parsed_df.withColumn("reason", reason).drop(
        "_value", "_is_error", "_opening"
    )


def validate_captures(payloads: DataFrame) -> DataFrame:
    """Deduplicate captures by ``captureid``, then add ``recordid`` and the rejection ``reason``."""
    return with_rejection_reason(
        repartition_for_parallelism(payloads.dropDuplicates(["captureid"]), "captureid")
    )


def _get_latest_valid_captures(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid capture per resource and record, with the count of valid rows in ``sound``."""
    latest_capture = F.max_by(
        F.struct("captureid", "capturedat", "payload"),
        F.struct("capturedat", "captureid"),
    )
    return (
        validated_df.filter("reason IS NULL")
        .groupBy("resource", "recordid")
        .agg(F.count("*").alias("sound"), latest_capture.alias("newest"))
        .select("resource", "recordid", "sound", "newest.*")
    )


def get_current_payloads(snapshot: Snapshot, *resources: str) -> DataFrame:
    """Return the latest valid capture for each record, optionally filtered to the given ``resources``."""
    payloads = snapshot["api_payloads"]
    filtered_df = (
        payloads.filter(F.col("resource").isin(*resources)) if resources else payloads
    )
    return _get_latest_valid_captures(
        with_rejection_reason(repartition_for_parallelism(filtered_df))
    ).drop("sound")


def get_current_captures(snapshot: Snapshot, *resources: str) -> DataFrame:
    """Like ``get_current_payloads``, with each payload parsed into the VARIANT ``document`` for looking up known fields."""
    return get_current_payloads(snapshot, *resources).withColumn(
        "document", prevent_inlining(parse_for_lookup("payload"))
    )


def ingest_captures(payloads: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest valid captures to ``current`` and invalid ones to ``quarantine``; return one summary row per record.

    Duplicate deliveries of a capture count once, and a newer invalid response never replaces an older valid one.
    """
    with ScratchSpace(payloads.sparkSession, under=output_dir) as scratch:
        validated_df = scratch.stage(validate_captures(payloads))
        current_df, quarantine_df = run_concurrently(
            payloads.sparkSession,
            [
                lambda: write_table(
                    _get_latest_valid_captures(validated_df), f"{output_dir}/current"
                ),
                lambda: write_table(
                    validated_df.filter("reason IS NOT NULL"),
                    f"{output_dir}/quarantine",
                ),
            ],
        )
    rejected_counts = (
        quarantine_df.filter("recordid IS NOT NULL")
        .groupBy("resource", "recordid")
        .count()
    )
    return project(
        current_df.join(rejected_counts, ["resource", "recordid"], "full"),
        "resource recordid",
        captures=null_to_zero("sound") + null_to_zero("count"),
        rejected=null_to_zero("count"),
        captureid="captureid",
        capturedat="capturedat",
        payload="payload",
    )


def payload_ingest(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None
) -> DataFrame:
    """Load the snapshot's captured payloads, quarantine invalid ones and keep the latest valid one per record."""
    return ingest_captures(
        open_snapshot(spark, source)["api_payloads"],
        resolve_output_dir(spark, output, "payload_ingest"),
    )


def payload_file_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Like ``payload_ingest``, for a folder with one JSON file per capture."""
    return ingest_captures(
        read_payload_files(spark, folder),
        resolve_output_dir(spark, output, "payload_ingest"),
    )
