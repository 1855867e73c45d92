"""Tests for the serving store: completeness, extract parity, and data skipping for key and date range queries."""

import re
from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from chartloom import Snapshot
from chartloom.extracts.histories import HISTORY_SOURCES, with_patient
from chartloom.extracts.slots import SLOTS
from chartloom.plans.serving import serving_store
from chartloom.sources.schemas import DATABASE_TABLES
from chartloom.sources.store import open_store, write_store
from tests.awkward_data import generate_edge_case_rows
from tests.support import at, get_physical_plan, sum_plan_metric, settings, values


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return Snapshot.from_folder(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def store(spark, raw, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    write_store(raw, store_dir)
    return open_store(spark, store_dir, "sample")


def rows_of(df) -> Counter:
    return Counter(map(repr, df.collect()))


def rows_read(df) -> int:
    df.collect()
    return sum_plan_metric(df, "Scan", "numOutputRows")


def test_store_preserves_all_rows_in_tables_named_by_source(
    spark, snapshot_of, tmp_path
):
    edge_case_snapshot = Snapshot.from_folder(
        spark, snapshot_of(**generate_edge_case_rows(4))
    )
    write_store(edge_case_snapshot, f"{tmp_path}/it's a store", buckets=2)
    edge_case_store = open_store(spark, f"{tmp_path}/it's a store", "awkward")
    for table in DATABASE_TABLES:
        assert rows_of(edge_case_store.stored(table)) == rows_of(
            edge_case_snapshot.stored(table)
        )
    allergies_df = edge_case_snapshot.stored("chart_entries").filter(
        "src = 'allergies'"
    )
    assert rows_of(spark.sql("SELECT * FROM awkward.allergies")) == rows_of(
        allergies_df
    )
    assert values(spark.table("awkward.lookups_undeclared"), "src") == [
        ("not known/yet",)
    ]


@pytest.mark.parametrize(
    ("source", "key"),
    [
        ("users", "uid"),
        ("enc", "encounterid"),
        ("enc", "patientid"),
        ("oldrxmain", "oldrxid"),
        ("labdata", "reportid"),
        ("insurancedetail", "pid"),
        ("labdatadetail", "reportid"),
        ("oldrxdetail", "oldrxid"),
        ("problemlist", "patientid"),
        ("social", "encounterid"),
        ("referral", "id"),
    ],
)
def test_point_lookup_scans_small_fraction_of_table(raw, store, source, key):
    key_values = [
        value for (value,) in values(raw[source].select(key).dropna().distinct(), key)
    ]
    key_filter = F.col(key) == key_values[len(key_values) // 2]
    assert rows_of(store[source].filter(key_filter)) == rows_of(
        raw[source].filter(key_filter)
    )
    assert rows_read(store[source].filter(key_filter)) < raw[source].count() / 5


def test_bloom_filters_skip_data_for_secondary_key_lookup(spark, raw, store):
    order_number = (
        raw["oldrxmain"]
        .filter("trim(rxorderno) <> ''")
        .orderBy(F.hash("oldrxid"))
        .first()
        .rxorderno
    )
    lookup_prescriptions = partial(
        store.prescriptions_numbered, [order_number.lower().rstrip()]
    )
    assert (
        rows_of(lookup_prescriptions())
        == rows_of(raw.prescriptions_numbered(*lookup_prescriptions.args))
        != Counter()
    )
    with settings(
        spark,
        {
            "parquet.filter.bloom.enabled": "false",
            "parquet.filter.dictionary.enabled": "false",
        },
    ):
        rows_read_without_bloom = rows_read(lookup_prescriptions())
    with settings(spark, {"parquet.filter.dictionary.enabled": "false"}):
        assert rows_read(lookup_prescriptions()) <= rows_read_without_bloom / 2


def test_date_range_query_prunes_month_partitions(raw, store):
    date_range = {"start": date(2026, 5, 25), "end": date(2026, 6, 30)}
    slots_df = SLOTS.extract(store, **date_range)
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2026-05[^\]]*<= 2026-06",
        get_physical_plan(slots_df),
    )
    assert rows_of(slots_df) == rows_of(SLOTS.extract(raw, **date_range))
    visits_df = store.visits_between(*date_range.values())
    assert rows_of(visits_df) == rows_of(raw.visits_between(*date_range.values()))
    assert sum_plan_metric(visits_df, "Scan", "numPartitions") == 2


@pytest.mark.parametrize(
    "child", [*HISTORY_SOURCES, "family", "diagnosis", "telenc", "labdata", "oldrxmain"]
)
def test_child_tables_join_encounters_without_shuffle(spark, raw, store, child):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = with_patient(store[child], store["enc"])
        assert "Exchange" not in get_physical_plan(joined_df)
        assert rows_of(joined_df) == rows_of(with_patient(raw[child], raw["enc"]))
