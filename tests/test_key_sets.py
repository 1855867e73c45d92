"""Test filtering rows by a cohort that is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from chartloom import read_table
from chartloom.operators.joins import collect_keys, filter_by_keys
from chartloom.operators.key_sets import KEY_FILTER_BYTES, KeySet
from chartloom.operators.sizing import SMALL_INPUT_BYTES
from chartloom.plans.cohort_export import registry_export
from chartloom.sources.keyed_table import KeyedTable
from tests.support import (
    get_physical_plan,
    sum_plan_metric,
    settings,
    create_df,
    values,
)

NUM_ROWS = 200_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark, {SMALL_INPUT_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def rows(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "nullif(id, 5) AS number", "string(id % 1000) AS text", "double(id) AS real"
    )


def make_cohort_df(spark, size):
    """Return duplicated int keys (narrower than the bigint keys in `rows`), including nulls and one unmatched key."""
    return spark.range(-1, size).selectExpr(
        "explode(array(int(7 * id), int(7 * id), NULL))"
    )


@pytest.mark.parametrize("size", [0, 1000, 20_000])
def test_shuffle_size_scales_with_cohort_size(spark, rows, size):
    filtered_df = filter_by_keys(rows, "number", make_cohort_df(spark, size))
    assert sorted(row.number for row in filtered_df.collect()) == list(
        range(0, 7 * size, 7)
    )
    assert (
        sum_plan_metric(filtered_df, "Exchange", "shuffleRecordsWritten")
        <= 2 * size + 0.003 * NUM_ROWS
    )


def test_filter_by_keys_supports_composite_keys(spark, rows):
    keys_df = spark.range(500).selectExpr(
        "string(id)", "id + 1000 * (id % 2) + int(id = 4)"
    )
    filtered_df = filter_by_keys(rows, [F.lower("text"), "number"], keys_df)
    assert values(filtered_df, "number") == sorted(
        (n + 1000 * (n % 2),) for n in range(500) if n != 4
    )
    assert KeySet(keys_df).screen(rows, ["text", "number"]).count() < 0.01 * NUM_ROWS


@pytest.mark.parametrize(("limit", "passing"), [(5000, (0.1, 0.5)), (64, (1, 1))])
def test_key_filter_respects_size_limit_and_result_stays_exact(
    spark, rows, limit, passing
):
    with settings(spark, {KEY_FILTER_BYTES: limit}):
        key_set = KeySet(make_cohort_df(spark, 10_000))
        assert (
            passing[0]
            <= key_set.screen(rows, ["number"]).count() / NUM_ROWS
            <= passing[1]
        )
        assert filter_by_keys(rows, "number", key_set).count() == 10_000


def test_keys_are_not_hashed_when_column_type_differs(spark, rows):
    assert filter_by_keys(rows, "real", make_cohort_df(spark, 100)).count() == 100


def test_broadcastable_keys_skip_key_filter(spark, rows):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = get_physical_plan(
            filter_by_keys(rows, "number", make_cohort_df(spark, 1000))
        )
    assert (
        plan.count("BroadcastHashJoin") == 1 and "Exchange hashpartitioning" not in plan
    )


@pytest.mark.parametrize(
    ("size", "most_broadcast"), [(1000, 1000), (20_000, 20_000 // 30), (100_000, 0)]
)
def test_collect_keys_broadcasts_only_small_key_sets_or_selective_filters(
    spark, rows, size, most_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        filtered_df = filter_by_keys(
            rows, "number", collect_keys(spark.range(0, 2 * size, 2))
        )
        assert sorted(row.number for row in filtered_df.collect()) == list(
            range(0, 2 * size, 2)
        )
    assert (
        sum_plan_metric(filtered_df, "BroadcastExchange", "numOutputRows")
        <= most_broadcast
    )
    assert sum_plan_metric(filtered_df, "Exchange", "shuffleRecordsWritten") <= 3 * size


def test_keyed_table_shuffles_only_rows_changed_by_later_batches(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), rows.drop("real").schema, ["number"])
    table.upsert(rows, 0)
    changes_df = create_df(
        spark, "number long, text string", [(None, "new"), (1, "new"), (2, "gone")]
    )
    table.upsert(changes_df, 1, delete_where="text = 'gone'")
    current_df = table.read()
    expected = {
        key: str(key % 1000) for key in range(NUM_ROWS) if key not in (2, 5)
    } | {None: "new", 1: "new"}
    assert sorted(map(tuple, current_df.collect()), key=repr) == sorted(
        expected.items(), key=repr
    )
    assert sum_plan_metric(current_df, "Exchange", "shuffleRecordsWritten") < 100


def test_registry_export_includes_only_cohort_patient_records(
    spark, snapshot_of, tmp_path
):
    problems = [(7, 5, 0), (8, 5, 1), (8, 6, 0), (9, 5, None)]
    snapshot_dir = snapshot_of(
        problemlist=[
            dict(zip(("patientid", "itemid", "inactiveflag"), row, strict=True))
            for row in problems
        ],
        enc=[
            {"encounterid": encounter_id, "patientid": patient_id}
            for encounter_id, patient_id in enumerate((7, 7, 8))
        ],
        oldrxmain=[
            {
                "oldrxid": 10 + encounter_id,
                "encounterid": encounter_id,
                "rxorderno": "A",
            }
            for encounter_id in (1, 2)
        ],
        labdata=[
            {"reportid": 20 + encounter_id, "encounterid": encounter_id}
            for encounter_id in (0, 1, 2)
        ],
    )
    counts_df = registry_export(spark, snapshot_dir, str(tmp_path), problem=5)
    assert values(counts_df, "patientid visits prescriptions lab_reports") == [
        (7, 2, 1, 2),
        (9, 0, 0, 0),
    ]
    medications_df = read_table(
        spark, f"{tmp_path}/registry_export/medication_extract/table"
    )
    assert values(medications_df, "oldrxid continued") == [(11, True)]
