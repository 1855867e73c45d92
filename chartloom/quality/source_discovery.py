"""Infer the source column of each API field by scoring all candidates, and the code table of each coded field.

Every value is expanded into the normalized variants it can match on. A record's fields and columns are then
equi-joined on these variants, which avoids comparing every field with every column.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType, TimestampNTZType

from chartloom.functions.columns import project
from chartloom.functions.dates import clock, iso_day, iso_moment, text_date, us_day
from chartloom.functions.json_values import json_object
from chartloom.functions.numbers import null_to_zero, text_decimal, text_number
from chartloom.functions.text import as_text, match_key
from chartloom.operators.code_tables import (
    MiningThresholds,
    find_label_mismatches,
    mine_code_tables,
)
from chartloom.operators.joins import filter_by_keys
from chartloom.operators.json_tree import json_leaves, no_position
from chartloom.payloads.captures import get_current_payloads
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage

# Source table and key column for each resource type.
_RESOURCE_TABLE_KEYS = {
    "patient": ("users", "uid"),
    "coverage": ("insurancedetail", "id"),
    "appointment": ("enc", "encounterid"),
}

_CODE_TYPES = IntegralType | StringType


def _tag_with_type(type_name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{type_name} "), as_text(value))


def _parse_text_variants() -> list[Column]:
    parsers = {
        "text": match_key,
        "number": text_number,
        "decimal": text_decimal,
        "date": text_date,
    }
    return [
        _tag_with_type(type_name, parse("text")) for type_name, parse in parsers.items()
    ]


def _unpivot_column_values(df: DataFrame, resource: str, key: str) -> DataFrame:
    """Unpivot non-array columns to one row per non-blank value, with ``columnname`` and trimmed ``text`` or ``time``."""
    value_structs = [
        json_object(
            columnname=F.lit(field.name),
            text=(
                F.lit(None).cast("string")
                if is_timestamp
                else F.trim(as_text(field.name))
            ),
            time=field.name if is_timestamp else F.lit(None).cast("timestamp_ntz"),
        )
        for field, is_timestamp in (
            (field, isinstance(field.dataType, TimestampNTZType)) for field in df.schema
        )
        if not isinstance(field.dataType, ArrayType)
    ]
    values_df = df.select(
        F.lit(resource).alias("resource"),
        F.col(key).alias("recordid"),
        F.inline(F.array(*value_structs)),
    )
    return values_df.filter(F.isnotnull("time") | (F.col("text") != ""))


def _load_leaves_and_columns(
    snapshot: Snapshot, coded_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the JSON leaves outside arrays and the column values of records with both a capture and a source row."""
    payloads_df = stage(get_current_payloads(snapshot, *_RESOURCE_TABLE_KEYS))
    matched_payload_dfs, column_value_dfs = [], []
    for resource, (table, key) in _RESOURCE_TABLE_KEYS.items():
        resource_df, source_df = payloads_df.filter(
            F.col("resource") == resource
        ), snapshot.stored(table)
        if coded_only:
            source_df = source_df.select(
                [
                    field.name
                    for field in source_df.schema
                    if isinstance(field.dataType, _CODE_TYPES)
                ]
            )
        source_df = filter_by_keys(source_df, key, resource_df.select("recordid"))
        matched_payload_dfs.append(
            filter_by_keys(resource_df, "recordid", source_df.select(key))
        )
        column_value_dfs.append(_unpivot_column_values(source_df, resource, key))
    leaves_df = json_leaves(
        stage(reduce(DataFrame.union, matched_payload_dfs)),
        ["resource", "recordid"],
        "payload",
        no_position,
    )
    leaf_text_df = project(
        leaves_df, "resource recordid jsonpath", text=F.trim("leafvalue")
    ).dropna()
    return stage(leaf_text_df.filter("text <> ''")), stage(
        reduce(DataFrame.union, column_value_dfs)
    )


def _count_value_matches(fields_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Count, per resource, JSON path and column, the leaves that match that column's value in the same record."""
    leaf_keys = ["resource", "recordid", "jsonpath", "text"]
    time_variants = F.array(
        *[
            _tag_with_type("time", formatter("time"))
            for formatter in (iso_day, us_day, clock, iso_moment)
        ]
    )
    column_variants = F.when(
        F.isnull("time"), F.array(*_parse_text_variants())
    ).otherwise(time_variants)
    field_variants = F.array(
        *_parse_text_variants(), _tag_with_type("time", F.col("text"))
    )
    source_df = project(
        columns_df, "resource recordid columnname", reading=F.explode(column_variants)
    )
    api_df = project(
        fields_df.groupBy(*leaf_keys).count(),
        *leaf_keys,
        "count",
        reading=F.explode(field_variants),
    )
    matches_df = (
        api_df.join(source_df, ["resource", "recordid", "reading"])
        .drop("reading")
        .distinct()
    )
    return matches_df.groupBy("resource", "jsonpath", "columnname").agg(
        F.sum("count").alias("agreeing")
    )


def field_source_discovery(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Score every column of a record's source row as a candidate for every captured field outside arrays.

    Two strings match if they normalize to the same text or parse to the same number, decimal or date. A string
    matches a timestamp if it equals one of its formatted forms. ``score`` is the Dice coefficient of the path's and
    the column's informative values, and ``ordinal`` ranks each path's columns by score. A path with no matching
    column gets one row with a null ``columnname``.
    """
    # Exclude zeros, which would match any unset field.
    fields_df, columns_df = (
        df.filter("NOT text <=> '0'")
        for df in _load_leaves_and_columns(open_snapshot(spark, source))
    )
    path_keys = ["resource", "jsonpath"]
    column_keys = ["resource", "columnname"]
    match_counts_df = _count_value_matches(fields_df, columns_df).join(
        columns_df.groupBy(*column_keys).count(), column_keys
    )
    scored_df = project(
        fields_df.groupBy(*path_keys)
        .agg(F.count("*").alias("api_values"))
        .join(match_counts_df, path_keys, "left"),
        *path_keys,
        "columnname api_values",
        source_values=null_to_zero("count"),
        agreeing=null_to_zero("agreeing"),
        score=2
        * null_to_zero("agreeing")
        / (F.col("api_values") + null_to_zero("count")),
    )
    ordinal = F.row_number().over(
        Window.partitionBy(*path_keys).orderBy(F.desc("score"), "columnname")
    )
    return scored_df.select(
        *path_keys, ordinal.alias("ordinal"), *scored_df.columns[2:]
    )


def code_label_discovery(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    min_observations: int = MiningThresholds.observations,
    min_share: float = MiningThresholds.share,
    min_strength: float = MiningThresholds.strength,
) -> DataFrame:
    """Infer the API's code tables: the integer or string column that determines each captured field, and its labels.

    Codes are trimmed and lowercased, values are only trimmed, and blanks are excluded. A code qualifies once it has
    ``min_observations``. A dependency holds if qualifying codes cover ``min_share`` of its observations and their
    labels reach ``min_strength`` (see ``mine_code_tables``). Writes and returns ``code_tables``. Records whose
    captured value differs from their code's label are written to ``exceptions``.
    """
    thresholds = MiningThresholds(min_observations, min_share, min_strength)
    leaves_df, columns_df = _load_leaves_and_columns(
        open_snapshot(spark, source), coded_only=True
    )
    fields_df = leaves_df.withColumnRenamed("text", "value")
    codes_df = project(columns_df, "resource recordid columnname", code=F.lower("text"))
    output_dir = resolve_output_dir(spark, output, "code_label_discovery")
    code_tables_df = write_table(
        mine_code_tables(codes_df, fields_df, thresholds), f"{output_dir}/code_tables"
    )
    write_table(
        find_label_mismatches(code_tables_df, codes_df, fields_df),
        f"{output_dir}/exceptions",
    )
    return code_tables_df
