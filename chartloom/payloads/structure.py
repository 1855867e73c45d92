"""Flatten and profile captured payloads without assuming a schema."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.operators.joins import lookup_summary
from chartloom.operators.json_tree import json_leaves, json_paths
from chartloom.payloads.captures import get_current_payloads, validate_captures
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import stage


def payload_flatten(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Flatten every current capture to one row per leaf, with its path, type and value, for comparison."""
    captures = stage(get_current_payloads(open_snapshot(spark, source)))
    return json_leaves(captures, ["resource", "recordid"], "payload")


def payload_field_catalog(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Build a catalog of the JSON paths, types and frequencies in each resource's current captures.

    ``share`` is the fraction of the resource's captures that contain the path with that type, and ``dominant``
    marks the most frequent type of each path.
    """
    captures = stage(get_current_payloads(open_snapshot(spark, source)))
    field_counts = (
        json_paths(captures, ["resource", "recordid"], "payload")
        .filter("jsonpath <> '$'")
        .groupBy("resource", "jsonpath", "jsontype")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("recordid").alias("captures"),
        )
    )
    type_rank_window = Window.partitionBy("resource", "jsonpath").orderBy(
        F.desc("occurrences"), "jsontype"
    )
    return project(
        lookup_summary(
            field_counts,
            captures.groupBy("resource").count(),
            "resource",
            "resource",
            total="count",
        ),
        "resource jsonpath jsontype occurrences captures",
        share=F.col("captures") / F.col("total"),
        dominant=F.row_number().over(type_rank_window) == 1,
    )


def capture_drift(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Find fields that change between valid captures of the same record, where a mismatch may just be stale data.

    Only records captured more than once are considered. Per resource and path, ``records`` counts those with the path
    in any capture, ``changed`` counts those where its value, type or presence differs, and ``share`` is their ratio.
    """
    record_keys = ["resource", "recordid"]
    valid_df = validate_captures(open_snapshot(spark, source)["api_payloads"]).filter(
        "reason IS NULL"
    )
    staged_df = stage(valid_df.select("captureid", *record_keys, "payload"))
    capture_counts = staged_df.groupBy(*record_keys).count()
    multi_capture_df = lookup_summary(
        staged_df, capture_counts, record_keys, record_keys, captures="count"
    ).filter("captures > 1")
    value_hash = F.xxhash64("jsontype", "leafvalue")
    has_changed = (F.count_distinct("captureid") < F.col("captures")) | (
        F.min(value_hash) != F.max(value_hash)
    )
    return (
        json_leaves(
            multi_capture_df, [*record_keys, "captureid", "captures"], "payload"
        )
        .groupBy(*record_keys, "captures", "jsonpath")
        .agg(has_changed.alias("differs"))
        .groupBy(
            *record_keys,
            F.regexp_replace("jsonpath", r"\[[0-9]+\]", "[]").alias("jsonpath")
        )
        .agg(F.max("differs").alias("differs"))
        .groupBy("resource", "jsonpath")
        .agg(F.count("*").alias("records"), F.count_if("differs").alias("changed"))
        .withColumn("share", F.col("changed") / F.col("records"))
    )
