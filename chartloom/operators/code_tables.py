"""Mine approximate functional dependencies from a record's columns to its fields, and the code tables they imply.

Strength is Goodman and Kruskal's lambda (1954): the proportional reduction in error from knowing the column,
relative to always predicting the field's mode. Unlike accuracy, it is not inflated by nearly constant fields.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import alias_columns, project
from chartloom.operators.joins import lookup, lookup_required, lookup_summary
from chartloom.sources.storage import stage

_RECORD_KEY = ["resource", "recordid"]
_CANDIDATE_KEY = ["resource", "jsonpath", "columnname"]
_CANDIDATE_ID_COLUMNS = ["pathid", "columnid"]
_CODE_KEY = ["resource", "columnname", "code"]
_VALUE_KEY = ["resource", "jsonpath", "value"]


@dataclass(frozen=True)
class MiningThresholds:
    """Minimum ``observations`` for a code to be frequent, and minimum frequent-code ``share`` and ``strength``."""

    observations: int = 3
    share: float = 0.5
    strength: float = 0.8

    def __post_init__(self) -> None:
        if self.observations < 1 or not (
            0 <= self.share <= 1 and 0 <= self.strength <= 1
        ):
            raise ValueError(
                f"A code needs at least one observation, and shares lie between 0 and 1: {self}."
            )


def _build_value_dictionary(
    rows: DataFrame, name_col: str, value_col: str
) -> DataFrame:
    """Dictionary-encode ``value_col`` per resource and ``name_col`` (a path or column), with each value's ``count``.

    ``textid`` identifies the resource, name and value, and increases in value order. ``nameid`` identifies the
    resource and name.
    """
    name_key = ["resource", name_col]
    counts_df = rows.groupBy(*name_key, value_col).count().orderBy(value_col, *name_key)
    value_ids_df = stage(
        counts_df.withColumn("textid", F.monotonically_increasing_id())
    )
    name_ids_df = value_ids_df.groupBy(*name_key).agg(F.min("textid").alias("nameid"))
    return lookup_summary(value_ids_df, name_ids_df, name_key, name_key, "nameid")


def _build_contingency_table(
    codes: DataFrame,
    fields: DataFrame,
    code_dictionary: DataFrame,
    value_dictionary: DataFrame,
    min_observations: int,
) -> DataFrame:
    """Count ``observations`` and find the ``lowest`` value id per candidate, ``codeid`` and ``repeated`` value.

    Every field of a record is joined to every code, so the pairs contain only numeric ids, which Spark can aggregate
    without sorting. Most pairs involve an id, a name or a date and would each add a row to the shuffle. To avoid
    this, codes too rare to reach ``min_observations`` and values that occur only once are grouped under null.
    Neither affects the result.
    """
    # A path can repeat within a record, so one record may contribute several observations to a code.
    max_values_per_path = (
        fields.groupBy(*_RECORD_KEY, "jsonpath").count().agg(F.max("count")).scalar()
    )
    frequent_code_id = F.when(
        F.col("count") * max_values_per_path >= min_observations, F.col("textid")
    )
    repeated_value_id = F.when(F.col("count") > 1, F.col("textid"))
    fields = lookup(
        fields,
        value_dictionary,
        _VALUE_KEY,
        _VALUE_KEY,
        pathid="nameid",
        valueid="textid",
        repeated=repeated_value_id,
    )
    codes = lookup(
        codes,
        code_dictionary,
        _CODE_KEY,
        _CODE_KEY,
        columnid="nameid",
        codeid=frequent_code_id,
    )
    return (
        fields.join(codes.hint("merge"), _RECORD_KEY)
        .groupBy(*_CANDIDATE_ID_COLUMNS, "codeid", "repeated")
        .agg(*alias_columns(observations=F.count("*"), lowest=F.min("valueid")))
    )


def _mode_count() -> Column:
    """Return the count of a contingency row's most frequent value, which is 1 for grouped single-occurrence values."""
    return F.when(F.isnull("repeated"), 1).otherwise(F.col("observations"))


def mine_code_tables(
    codes: DataFrame, fields: DataFrame, thresholds: MiningThresholds
) -> DataFrame:
    """Find the columns that determine a field, and the label of each code.

    Both inputs identify a record by ``resource`` and ``recordid``, and are scanned several times. ``codes`` also has
    ``columnname`` and ``code``, and ``fields`` has ``jsonpath`` and ``value``; all must be non-null. Returns one row
    per frequent code in each dependency that meets ``thresholds``, with its most frequent value as ``label`` (ties
    go to the lowest), the ``support`` and ``exceptions`` counts for that label, and the dependency's ``strength``.
    """
    code_dictionary = _build_value_dictionary(codes, "columnname", "code")
    value_dictionary = _build_value_dictionary(fields, "jsonpath", "value")
    contingency_df = stage(
        _build_contingency_table(
            codes, fields, code_dictionary, value_dictionary, thresholds.observations
        )
    )
    entry_key = [*_CANDIDATE_ID_COLUMNS, "codeid"]
    is_frequent = F.isnotnull("codeid") & (F.col("seen") >= thresholds.observations)
    code_stats_df = stage(
        contingency_df.groupBy(*entry_key).agg(
            *alias_columns(support=F.max(_mode_count()), seen=F.sum("observations"))
        )
    )

    total_frequent, total_support = (
        F.sum(F.when(is_frequent, F.col(name))) for name in ("seen", "support")
    )
    totals_df = code_stats_df.groupBy(*_CANDIDATE_ID_COLUMNS).agg(
        *alias_columns(
            everything=F.sum("seen"), counted=total_frequent, supported=total_support
        )
    )
    # Accuracy is an upper bound on strength, so it prunes most candidates before the contingency table is read again.
    share = F.col("counted") / F.col("everything")
    accuracy = F.col("supported") / F.col("counted")
    candidates_df = stage(
        totals_df.filter(
            (share >= thresholds.share) & (accuracy >= thresholds.strength)
        )
    )
    contingency_df, code_stats_df = (
        df.join(candidates_df, _CANDIDATE_ID_COLUMNS, "left_semi")
        for df in (contingency_df, code_stats_df.filter(is_frequent))
    )
    pruned_df = stage(
        lookup_required(
            contingency_df,
            code_stats_df.hint("merge"),
            entry_key,
            entry_key,
            "support seen",
        )
    )

    baseline_df = (
        pruned_df.groupBy(*_CANDIDATE_ID_COLUMNS, "repeated")
        .agg(F.sum("observations").alias("observations"))
        .groupBy(*_CANDIDATE_ID_COLUMNS)
        .agg(F.max(_mode_count()).alias("guessed"))
    )
    strength = F.try_divide(
        F.col("supported") - F.col("guessed"), F.col("counted") - F.col("guessed")
    )
    dependencies_df = baseline_df.join(candidates_df, _CANDIDATE_ID_COLUMNS).filter(
        strength >= thresholds.strength
    )
    code_tables_df = (
        lookup_required(
            pruned_df,
            dependencies_df,
            _CANDIDATE_ID_COLUMNS,
            _CANDIDATE_ID_COLUMNS,
            strength=strength,
        )
        .groupBy(*entry_key, "support", "seen", "strength")
        .agg(F.min_by("lowest", F.struct(-_mode_count(), "lowest")).alias("labelid"))
        .transform(
            lookup, code_dictionary.hint("merge"), "codeid", "textid", *_CODE_KEY
        )
        .transform(
            lookup,
            value_dictionary.hint("merge"),
            "labelid",
            "textid",
            "jsonpath",
            label="value",
        )
    )
    return project(
        code_tables_df,
        *_CANDIDATE_KEY,
        "code label support",
        exceptions=F.col("seen") - F.col("support"),
        strength="strength",
    )


def find_label_mismatches(
    code_tables: DataFrame, codes: DataFrame, fields: DataFrame
) -> DataFrame:
    """Return the observations whose ``value`` differs from the ``label`` in ``code_tables`` for the record's code."""
    expected_df = lookup_required(
        codes, code_tables, _CODE_KEY, _CODE_KEY, "jsonpath label"
    )
    mismatches_df = expected_df.join(fields, [*_RECORD_KEY, "jsonpath"]).filter(
        "value <> label"
    )
    return mismatches_df.select(*_CANDIDATE_KEY, "recordid", "code", "label", "value")
