"""Test code table mining from captured API payloads against a brute-force reference. All records are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from chartloom import read_table
from chartloom.extracts.patients import ETHNICITY_LABELS
from chartloom.operators.code_tables import MiningThresholds, mine_code_tables
from chartloom.quality.source_discovery import code_label_discovery
from chartloom.sources.storage import stage
from tests.support import make_payload_row, get_physical_plan, create_df, values


def reference_code_tables(codes, fields, thresholds):
    candidates = defaultdict(lambda: defaultdict(Counter))
    for record_id, column, code in codes:
        for path, value in (field[1:] for field in fields if field[0] == record_id):
            candidates[path, column][code][value] += 1
    for candidate, counts_by_code in sorted(candidates.items()):
        frequent_codes = {
            code: counts
            for code, counts in sorted(counts_by_code.items())
            if counts.total() >= thresholds.observations
        }
        overall_counts = sum(frequent_codes.values(), Counter())
        total = overall_counts.total()
        mode_count = max(overall_counts.values(), default=0)
        if total == mode_count or total < thresholds.share * sum(
            counts.total() for counts in counts_by_code.values()
        ):
            continue
        strength = (
            sum(max(counts.values()) for counts in frequent_codes.values()) - mode_count
        ) / (total - mode_count)
        for code, counts in (
            frequent_codes.items() if strength >= thresholds.strength else ()
        ):
            label = max(sorted(counts), key=counts.get)
            yield *candidate, code, label, counts[label], counts.total() - counts[
                label
            ], strength


@pytest.mark.parametrize(
    "thresholds", [MiningThresholds(), MiningThresholds(2, 0.1, 0.0)]
)
def test_code_table_mining_matches_brute_force(spark, thresholds):
    rng, codes, fields = random.Random(0), [], []
    for record_id in range(120):
        row = {
            f"of{cardinality}": str(rng.randrange(cardinality))
            for cardinality in (1, 2, 5, 40, 70, 1000)
        }
        codes += [(record_id, *cell) for cell in row.items() if rng.random() < 0.9]
        # The last JSON path duplicates the previous one.
        for column, noise in [
            (column, noise) for column in row for noise in (0.0, 0.12, 0.7)
        ] + [("of1000", 0.7)]:
            value = (
                f"stray {rng.randrange(300)}"
                if rng.random() < noise
                else f"label {row[column]}"
            )
            fields.append((record_id, f"$.{column}.{noise}", value))
    input_dfs = [
        create_df(
            spark,
            f"resource string, recordid long, {columns}",
            [("patient", *row) for row in rows],
        )
        for rows, columns in (
            (codes, "columnname string, code string"),
            (fields, "jsonpath string, value string"),
        )
    ]
    actual = values(
        mine_code_tables(*input_dfs, thresholds),
        "jsonpath columnname code label support exceptions strength",
    )
    assert actual == list(reference_code_tables(codes, fields, thresholds)) != []


def test_pair_counts_avoid_sort_aggregation_and_break_ties_lexicographically(
    spark, monkeypatch
):
    plans = []

    def capture_plan_and_stage(df):
        plans.append(get_physical_plan(df))
        return stage(df)

    monkeypatch.setattr("chartloom.operators.code_tables.stage", capture_plan_and_stage)
    observations = [
        ("a", "é"),
        ("a", "z"),
        ("a", "Z"),
        ("b", "10"),
        ("b", "9"),
        ("b", "9"),
        ("b", "10"),
    ]
    observations_df = create_df(
        spark,
        "recordid long, code string, value string",
        [(n, *row) for n, row in enumerate(observations)],
    )
    codes_df = observations_df.selectExpr(
        "'patient' AS resource", "recordid", "'kind' AS columnname", "code"
    )
    fields_df = observations_df.selectExpr(
        "'patient' AS resource", "recordid", "'$.kind' AS jsonpath", "value"
    )
    code_tables_df = mine_code_tables(
        codes_df, fields_df, MiningThresholds(strength=0.2)
    )
    assert values(code_tables_df, "code label support exceptions strength") == [
        ("a", "Z", 1, 2, 0.2),
        ("b", "10", 2, 2, 0.2),
    ]
    assert plans and not re.search("SortAggregate|ObjectHashAggregate", "".join(plans))


def test_discovers_ethnicity_labels_and_reports_mismatched_record(
    spark, snapshot_of, tmp_path
):
    stored_codes = ["H"] * 4 + [" h "] + ["NH"] * 9 + ["ASKU"] * 6 + ["UNK"] * 2 + [" "]
    api_labels = [
        ETHNICITY_LABELS.get(code.strip().upper(), "Unknown") for code in stored_codes
    ]
    api_labels[0], api_labels[1] = "Stale label", f" {api_labels[1]} "
    snapshot_dir = snapshot_of(
        users=[
            {"uid": uid, "usertype": "patient", "ethnicity": code}
            for uid, code in enumerate(stored_codes)
        ],
        api_payloads=[
            make_payload_row(
                uid,
                {"ethnicity": label, "country": "US", "listed": [label]},
                record=uid,
            )
            for uid, label in enumerate([*api_labels, "No such patient"])
        ],
    )
    code_tables_df = code_label_discovery(spark, snapshot_dir, str(tmp_path))
    assert values(
        code_tables_df, "jsonpath columnname code label support exceptions strength"
    ) == [
        ("$.ethnicity", "ethnicity", "asku", "Declined to Specify", 6, 0, 10 / 11),
        ("$.ethnicity", "ethnicity", "h", "Hispanic or Latino", 4, 1, 10 / 11),
        ("$.ethnicity", "ethnicity", "nh", "Not Hispanic or Latino", 9, 0, 10 / 11),
    ]
    assert (
        read_table(spark, f"{tmp_path}/code_label_discovery/code_tables").count() == 3
    )
    exceptions_df = read_table(spark, f"{tmp_path}/code_label_discovery/exceptions")
    assert values(exceptions_df, "recordid code label value") == [
        (0, "h", "Hispanic or Latino", "Stale label")
    ]
    assert code_label_discovery(spark, snapshot_dir, min_strength=0.95).count() == 0
    with pytest.raises(ValueError, match="between 0 and 1"):
        code_label_discovery(spark, snapshot_dir, min_share=50)
