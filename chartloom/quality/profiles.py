"""Profile the source tables: value quality, record counts per patient and candidate foreign key relationships."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.extracts.histories import HISTORY_SOURCES
from chartloom.functions.columns import case_when, alias_columns, project
from chartloom.functions.dates import is_sentinel, text_date
from chartloom.functions.json_values import json_object
from chartloom.functions.numbers import text_decimal, text_number
from chartloom.functions.records import (
    first_nonzero_id,
    is_nonzero_id,
    filter_not_deleted,
)
from chartloom.operators.joins import lookup, lookup_required
from chartloom.operators.pivot import total_rows
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot

_NULL, _BLANK, _UNREADABLE, _SENTINEL, _GOOD = range(5)
_VALUE_COUNT_COLUMNS = (
    "null_rows",
    "blank_rows",
    "unreadable_rows",
    "sentinel_rows",
    "good_rows",
)

# Record types that reference the patient directly; history records are joined to the patient via an encounter.
_OWN_CHART_KINDS = ("allergies", "immunizations", "problemlist")
_OWN_WORKFLOW_KINDS = ("referral", "document")

# Foreign key columns whose target is unverified, and the candidate keys they might reference.
REFERENCE_COLUMNS = (
    "users.attendingdoctorid",
    "users.refprid",
    "enc.patientid",
    "enc.doctorid",
    "workflow_records.refto",
    "chart_entries.encounterid",
)
CANDIDATE_KEYS = ("users.uid", "users.updid", "enc.encounterid")

# Each theta sketch retains 2**14 hashes: at most 128 KiB, for a relative standard error of 0.8%.
_SKETCH_BITS = 14


def _make_text_classifier(
    parse: Callable[[str], Column], is_placeholder: Callable[[Column], Column]
) -> Callable[[str], Column]:
    def classify(name: str) -> Column:
        parsed_category = F.lit(_GOOD) - is_placeholder(parse(name)).cast("int")
        return case_when(
            [(F.isnull(name), _NULL), (F.rtrim(name) == "", _BLANK)],
            F.coalesce(parsed_category, F.lit(_UNREADABLE)),
        )

    return classify


def _classify_timestamp(name: str) -> Column:
    return case_when([(F.isnull(name), _NULL), (is_sentinel(name), _SENTINEL)], _GOOD)


_classify_date_text = _make_text_classifier(text_date, is_sentinel)
_classify_number_text = _make_text_classifier(text_number, lambda number: number == 0)
_classify_decimal_text = _make_text_classifier(text_decimal, lambda number: number == 0)

# The classifier for each source column that extracts must convert, grouped by table.
_COLUMN_CLASSIFIERS = {
    "users": {
        "dob": _classify_date_text,
        "zip": _classify_number_text,
        "npi": _classify_number_text,
    },
    "insurancedetail": {
        "startdate": _classify_date_text,
        "enddate": _classify_date_text,
        "groupno": _classify_number_text,
        "subscriberno": _classify_number_text,
        "copays": _classify_decimal_text,
    },
    "enc": {
        "encdate": _classify_timestamp,
        "arrivedtime": _classify_timestamp,
        "waittime": _classify_timestamp,
    },
    "labdata": {
        "transdate": _classify_timestamp,
        "colldate": _classify_timestamp,
        "resultdate": _classify_timestamp,
    },
}


def source_value_profile(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Count null, blank, unparseable, sentinel and valid values in the columns that extracts must convert."""
    snapshot = open_snapshot(spark, source)
    profiles = []
    for table, classifiers in _COLUMN_CLASSIFIERS.items():
        classified = project(
            snapshot[table],
            **{name: classify(name) for name, classify in classifiers.items()},
        )
        aggregate_rows = [
            alias_columns(
                tablename=F.lit(table),
                columnname=F.lit(name),
                **{
                    count_column: F.expr(f"count_if({name} = {code})")
                    for code, count_column in enumerate(_VALUE_COUNT_COLUMNS)
                },
            )
            for name in classifiers
        ]
        profiles.append(total_rows(classified, aggregate_rows))
    return reduce(DataFrame.union, profiles)


def record_census(
    spark: SparkSession, source: SnapshotOrFolder, top: int = 10
) -> DataFrame:
    """Rank the ``top`` patients by non-deleted record count for each record type, with that type's totals.

    Spark applies the rank limit in every map task, so only ``top`` rows per task and record type reach the window.
    """
    snapshot = open_snapshot(spark, source)
    record_type = F.col("src")
    chart = filter_not_deleted(snapshot["chart_entries"])
    workflow = filter_not_deleted(snapshot["workflow_records"])
    encounter_counts = (
        chart.filter(record_type.isin(*HISTORY_SOURCES))
        .groupBy("src", "encounterid")
        .count()
    )
    patient_record_dfs = [
        lookup_required(
            encounter_counts, snapshot["enc"], "encounterid", "encounterid", "patientid"
        ),
        chart.filter(record_type.isin(*_OWN_CHART_KINDS)).withColumn("count", F.lit(1)),
        workflow.filter(record_type.isin(*_OWN_WORKFLOW_KINDS)).withColumn(
            "count", F.lit(1)
        ),
    ]
    patient_counts = (
        reduce(
            DataFrame.union,
            [project(df, "patientid count", kind="src") for df in patient_record_dfs],
        )
        .filter(is_nonzero_id("patientid"))
        .groupBy("kind", "patientid")
        .agg(F.sum("count").alias("records"))
    )
    totals = patient_counts.groupBy("kind").agg(
        F.count("*").alias("kind_patients"), F.sum("records").alias("kind_records")
    )
    rank = F.row_number().over(
        Window.partitionBy("kind").orderBy(F.desc("records"), "patientid")
    )
    top_patients = patient_counts.select(
        "kind", rank.alias("ordinal"), "patientid", "records"
    ).filter(F.col("ordinal") <= top)
    return lookup(top_patients, totals, "kind", "kind", "kind_patients kind_records")


def approx_key_overlap(
    spark: SparkSession,
    source: SnapshotOrFolder,
    references: tuple[str, ...] = REFERENCE_COLUMNS,
    candidates: tuple[str, ...] = CANDIDATE_KEYS,
) -> DataFrame:
    """Estimate how many distinct values each reference column shares with each candidate key (``table.column``).

    Each table is scanned once to build fixed-size theta sketches, which are then intersected, so no ids are shuffled.
    """
    snapshot = open_snapshot(spark, source)
    sketch_columns = {
        name: name.replace(".", "_") for name in (*references, *candidates)
    }
    aggregates_by_table: dict[str, list[Column]] = {}
    for name, sketch in sketch_columns.items():
        table, column = name.split(".")
        aggregates_by_table.setdefault(table, []).append(
            F.theta_sketch_agg(first_nonzero_id(column), _SKETCH_BITS).alias(sketch)
        )
    sketches = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [
            snapshot[table].agg(*aggregates)
            for table, aggregates in aggregates_by_table.items()
        ],
    ).agg(
        *[F.any_value(sketch, True).alias(sketch) for sketch in sketch_columns.values()]
    )

    def estimate_overlap(reference: str, key: str) -> Column:
        cardinalities = [
            F.theta_sketch_estimate(sketch_columns[name]) for name in (reference, key)
        ]
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(sketch_columns[reference], sketch_columns[key])
        )
        return json_object(
            ref_column=F.lit(reference),
            key_column=F.lit(key),
            ref_values=cardinalities[0],
            key_values=cardinalities[1],
            shared_values=F.least(intersection_size, *cardinalities),
        )

    return sketches.select(
        F.inline(
            F.array(
                *[
                    estimate_overlap(reference, key)
                    for reference in references
                    for key in candidates
                ]
            )
        )
    )
