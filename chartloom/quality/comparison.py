"""Field-level comparison of extract values (``ours``) with API values (``theirs``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, col, case_when
from chartloom.functions.json_values import json_type, value_text
from chartloom.operators.pivot import count_outcomes

# Comparison outcome -> name of its count column in reports.
OUTCOME_COUNTS = {
    "match": "matches",
    "value_mismatch": "value_mismatches",
    "type_mismatch": "type_mismatches",
    "missing": "missing",
    "extra": "extra",
}


def as_json_value(value: ColumnOrName) -> Column:
    """Cast a string or integer column to a variant holding the JSON value that an export would contain."""
    return col(value).cast("variant")


def with_types_and_values(pairs: DataFrame) -> DataFrame:
    """Replace ``ours`` and ``theirs`` with ``..._type`` and ``..._value`` columns, treating JSON null as absent."""
    columns = {}
    for side, prefix in (("ours", "our"), ("theirs", "their")):
        columns[f"{prefix}_type"] = F.when(~F.is_variant_null(side), json_type(side))
        columns[f"{prefix}_value"] = value_text(side)
    return pairs.withColumns(columns).drop("ours", "theirs")


def with_outcome(pairs: DataFrame) -> DataFrame:
    """Add ``outcome`` to the result of ``with_types_and_values``.

    It is 'missing' if only the API has a value, 'extra' if only the extract does, and null if neither does.
    """
    our_type = F.col("our_type")
    their_type = F.col("their_type")
    outcome = case_when(
        [
            (our_type.isNull(), F.when(their_type.isNotNull(), "missing")),
            (their_type.isNull(), "extra"),
            (our_type != their_type, "type_mismatch"),
            (F.col("our_value") != F.col("their_value"), "value_mismatch"),
        ],
        "match",
    )
    return pairs.withColumn("outcome", outcome)


def compute_match_rates(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Count outcomes per group and add ``match_rate``, the fraction of matches; null if nothing was compared."""
    total_compared = sum(F.col(name) for name in OUTCOME_COUNTS.values())
    counts = count_outcomes(outcomes, keys, "outcome", OUTCOME_COUNTS)
    return counts.withColumn("match_rate", F.try_divide("matches", total_compared))
