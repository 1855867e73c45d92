"""Probabilistic record linkage of patients (Fellegi and Sunter, "A theory for record linkage", 1969).

A pair can reach the review threshold only by matching exactly on sufficiently rare values. Each record therefore
gets a *blocking key* for every combination of fields that would reach the threshold if all other fields scored
their best non-exact weight, and all records sharing a key are compared. Blocking misses no qualifying pair, and
very common values carry too little weight to form a key.
"""

from functools import reduce
from itertools import product
from math import log2
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.analytics.identity import normalize_name, normalize_phone
from chartloom.analytics.population import live_patients
from chartloom.functions.columns import ColumnOrName, col, case_when, project
from chartloom.functions.dates import is_sentinel, text_date
from chartloom.functions.records import is_nonzero_id, filter_not_deleted_strict
from chartloom.functions.text import as_text, present
from chartloom.operators.cooccurrence import count_item_pairs
from chartloom.operators.joins import (
    lookup,
    lookup_required,
    lookup_summary,
    lookup_unique,
)
from chartloom.operators.sizing import repartition_for_parallelism
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import stage

# Assumed probability that two records of the same person agree on each field.
_M_PROBABILITIES = {
    "first": 0.9,
    "last": 0.7,
    "born": 0.95,
    "mobile": 0.5,
    "home": 0.3,
    "email": 0.3,
    "address": 0.3,
}

# Match weights, in bits, for values one typo apart, a shared policy and a sex mismatch.
_TYPO_WEIGHTS = {"first": 5.0, "last": 5.0, "born": 3.0}
_POLICY_MATCH_WEIGHT = 6.0
_SEX_MISMATCH_WEIGHT = -4.0

# Fields that distinguish members of the same household.
_PERSONAL_FIELDS = ("first", "born")

# Household members share these fields, so only the highest weight among them counts.
_HOUSEHOLD_FIELDS = ("last", "mobile", "home", "email", "address", "policy")
_MAX_HOUSEHOLD_FALLBACK_WEIGHT = max(_TYPO_WEIGHTS["last"], _POLICY_MATCH_WEIGHT)

# Assumed fraction of records that have a duplicate.
_DUPLICATE_RATE = 0.02

# Accented letters and their ASCII equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"


def _normalise_text(column: str) -> Column:
    return present(
        F.regexp_replace(
            F.translate(F.lower(column), _ACCENTED_CHARS, _UNACCENTED_CHARS),
            r"[^\p{L}\p{N}]",
            "",
        )
    )


def _build_patient_profiles(snapshot: Snapshot) -> DataFrame:
    birth_date = text_date("dob")
    return project(
        repartition_for_parallelism(live_patients(snapshot), "uid"),
        "uid",
        first=_normalise_text("ufname"),
        last=_normalise_text("ulname"),
        born=F.when(~is_sentinel(birth_date), F.date_format(birth_date, "yyyyMMdd")),
        mobile=normalize_phone("umobileno"),
        home=normalize_phone("upphone"),
        email=normalize_name("uemail"),
        address=_normalise_text("upaddress"),
        sex=F.regexp_substr(normalize_name("sex"), F.lit(r"\A[fm]")),
    )


def _get_policy_numbers(snapshot: Snapshot) -> DataFrame:
    policies = filter_not_deleted_strict(snapshot["insurancedetail"]).filter(
        is_nonzero_id("insid") & F.col("subscriberno").rlike("[1-9]")
    )
    policy_number = F.concat(
        as_text("insid"), F.lit(" "), _normalise_text("subscriberno")
    )
    return project(policies, uid="pid", policy=policy_number).distinct()


def _deletion_variants(text: ColumnOrName) -> Column:
    """Return the text and all its single-character deletions. Strings one typo apart share at least one variant."""
    positions = F.sequence(F.lit(0), F.length(text))
    return F.transform(
        positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
    )


def _agreement_weight(frequencies_col: str, field: str, num_records: int) -> Column:
    """Return the frequency-adjusted weight of an exact match on ``field``. Rarer values get higher weights."""
    num_others = F.coalesce(
        F.try_element_at(frequencies_col, F.lit(field)) - 1, F.lit(1)
    )
    return F.greatest(
        F.log2(_M_PROBABILITIES[field] * num_records / num_others), F.lit(0.0)
    )


def _blocking_keys(num_records: int, min_weight: float) -> Column:
    """Return one blocking key per agreement pattern, or null where the pattern cannot reach ``min_weight``."""

    def agreement_options(
        fields: list[str], fallback_weight: float
    ) -> list[tuple[list[str], Column]]:
        is_shared = {field: F.map_contains_key("sharers", field) for field in fields}
        matches = [
            (
                [name],
                F.when(
                    is_shared[name], _agreement_weight("sharers", name, num_records)
                ),
            )
            for name in fields
        ]
        return [*matches, ([], F.lit(fallback_weight))]

    household_options = agreement_options(
        [name for name in _HOUSEHOLD_FIELDS if name in _M_PROBABILITIES],
        _MAX_HOUSEHOLD_FALLBACK_WEIGHT,
    )
    keys = []
    for pattern in product(
        *[
            agreement_options([field], _TYPO_WEIGHTS[field])
            for field in _PERSONAL_FIELDS
        ],
        household_options,
    ):
        key_cols = [field for fields, _ in pattern for field in fields]
        keys.append(
            F.when(
                sum(weight for _, weight in pattern) >= min_weight,
                F.xxhash64(F.lit(len(keys)), *key_cols),
            )
        )
    return F.array(*keys)


def _generate_candidate_pairs(
    records: DataFrame, policies: DataFrame, num_records: int, min_weight: float
) -> DataFrame:
    """Return candidate pairs ``(a, b)``, lower id first.

    Distinct profiles are paired if they share a blocking key. Exact duplicates are paired with their oldest record.
    """
    policy_hashes = policies.groupBy("uid").agg(
        F.bit_xor(F.xxhash64("policy")).alias("policies")
    )
    records = lookup(records, policy_hashes, "uid", "uid", "policies")
    records = records.withColumn("all", F.struct(*_M_PROBABILITIES, "sex", "policies"))
    canonical_ids = records.groupBy("all").agg(F.min("uid").alias("oldest"))
    records = stage(
        lookup_unique(records, canonical_ids, "all", "all", "oldest").drop("all")
    )
    keyed = project(
        records.filter("uid = oldest"),
        "uid",
        key=F.explode(_blocking_keys(num_records, min_weight)),
    )
    blocked_pairs = project(
        count_item_pairs(keyed.dropna(), "key", "uid"), a="item_a", b="item_b"
    )
    return blocked_pairs.union(
        project(records.filter("uid <> oldest"), a="oldest", b="uid")
    )


def _with_value_frequencies(profiles: DataFrame) -> DataFrame:
    """Add ``sharers``, a map from field to the number of records with the same value. Unique values are omitted."""
    unpivoted = profiles.unpivot(
        "uid", list(_M_PROBABILITIES), "detail", "value"
    ).filter("value IS NOT NULL")
    keys = ["detail", "value"]
    shared_values = lookup_summary(
        unpivoted, unpivoted.groupBy(*keys).count(), keys, keys, "count"
    ).filter("count > 1")
    frequencies = shared_values.groupBy("uid").agg(
        F.map_from_entries(F.collect_list(F.struct("detail", "count"))).alias("sharers")
    )
    return lookup(profiles, frequencies, "uid", "uid", "sharers")


def _field_match_weights(num_records: int) -> dict[str, Column]:
    """Return each field's match weight in bits for records ``x`` and ``y``, or 0 if either value is null.

    Placeholder phone numbers and common names get low weights, and a typo never outweighs an exact match.
    """
    names_swapped = (F.col("x.first") == F.col("y.last")) & (
        F.col("x.last") == F.col("y.first")
    )
    day_month_swapped = F.col("x.born") == F.regexp_replace(
        "y.born", r"(..)(..)\z", "$2$1"
    )
    weights = {}
    for field, m_probability in _M_PROBABILITIES.items():
        left = F.col(f"x.{field}")
        right = F.col(f"y.{field}")
        exact_weights = [
            _agreement_weight(f"{side}.sharers", field, num_records) for side in "xy"
        ]
        cases = [(left == right, exact_weights[0])]
        if field in _TYPO_WEIGHTS:
            within_one_edit = F.arrays_overlap(
                _deletion_variants(left), _deletion_variants(right)
            )
            is_typo = within_one_edit | (
                day_month_swapped if field == "born" else names_swapped
            )
            cases.append(
                (is_typo, F.least(F.lit(_TYPO_WEIGHTS[field]), *exact_weights))
            )
        weights[field] = case_when(
            [*cases, (left != right, log2(1 - m_probability))], 0.0
        )
    weights["policy"] = F.when(F.col("samepolicy"), _POLICY_MATCH_WEIGHT).otherwise(0.0)
    weights["sex"] = F.when(
        F.col("x.sex") != F.col("y.sex"), _SEX_MISMATCH_WEIGHT
    ).otherwise(0.0)
    return weights


def _score_pairs(
    pairs: DataFrame, records: DataFrame, policies: DataFrame, num_records: int
) -> DataFrame:
    """Compute the match probability of each pair ``(a, b)`` from its field weights and the prior odds of a match."""
    pair_keys = ["a", "b"]
    same_policy = (
        lookup_required(pairs, policies, "b", "uid", "policy")
        .transform(lookup_required, policies, ["a", "policy"], ["uid", "policy"])
        .select(*pair_keys)
        .distinct()
    )
    field_weights = _field_match_weights(num_records)
    weighted_pairs = (
        pairs.transform(
            lookup, same_policy, pair_keys, pair_keys, samepolicy=F.lit(True)
        )
        .transform(lookup, records, "a", "uid", x=F.struct("*"))
        .transform(lookup, records, "b", "uid", y=F.struct("*"))
        .withColumns(field_weights)
    )
    personal_weights = [
        F.col(field) for field in field_weights if field not in _HOUSEHOLD_FIELDS
    ]
    total_weight = reduce(add, personal_weights, F.greatest(*_HOUSEHOLD_FIELDS))

    def list_fields_where(predicate) -> Column:
        return F.concat_ws(
            ",", *[F.when(predicate(col(field)), field) for field in field_weights]
        )

    return project(
        weighted_pairs,
        patientid="a",
        duplicateid="b",
        score=1 / (1 + num_records / _DUPLICATE_RATE / F.pow(2.0, total_weight)),
        evidence_bits=total_weight,
        agreeing=list_fields_where(lambda weight: weight > 0),
        differing=list_fields_where(lambda weight: weight < 0),
    )


def patient_record_linkage(
    spark: SparkSession, source: SnapshotOrFolder, review_from: float = 0.5
) -> DataFrame:
    """Score likely duplicates among live patient records, allowing for typos, name changes and missing values.

    Returns the pairs whose ``score``, the estimated match probability, is at least ``review_from``, with the total
    match weight in bits and the fields that agree and differ. Exact duplicates are paired only with the oldest
    record in their group, which represents the group in all other pairs.
    """
    if not 0 < review_from < 1:
        raise ValueError(f"review_from must lie between 0 and 1, not at {review_from}.")
    snapshot = open_snapshot(spark, source)
    records = stage(_with_value_frequencies(stage(_build_patient_profiles(snapshot))))
    policies = _get_policy_numbers(snapshot)
    num_records = max(records.count(), 1)
    min_weight = (
        log2(num_records / _DUPLICATE_RATE * review_from / (1 - review_from)) - 1e-9
    )
    candidates = stage(
        _generate_candidate_pairs(records, policies, num_records, min_weight)
    )
    return stage(_score_pairs(candidates, records, policies, num_records)).filter(
        F.col("score") >= review_from
    )
