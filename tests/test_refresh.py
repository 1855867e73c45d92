"""Tests for incremental refresh of stored extracts, compared with a full rebuild. All changes are synthetic."""

import json
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from chartloom import Snapshot
from chartloom.extracts.reach import EXTRACT_DEPENDENCIES, Reads, find_affected_records
from chartloom.extracts.registry import RESOURCES
from chartloom.operators.sizing import SMALL_INPUT_BYTES
from chartloom.plans.refresh import MAINTAINED_RESOURCES, MaintainedExtracts
from chartloom.sources.changes import ChangeBatch
from chartloom.sources.keyed_table import KeyedTable
from chartloom.sources.schemas import DATABASE_TABLES, TABLE_BY_SOURCE, SchemaError
from chartloom.sources.stacked import filter_to_sources
from chartloom.sql_specs import get_sql_specs
from tests.support import (
    assert_same_records,
    at,
    get_physical_plan,
    sum_plan_metric,
    records,
    settings,
    query_duckdb,
    values,
)

ENCOUNTERS, VISITS, MEDICATIONS = MAINTAINED = MAINTAINED_RESOURCES
OTHER_EXTRACTS = [name for name in EXTRACT_DEPENDENCIES if name not in MAINTAINED]
LARGE_INPUT_CONF = {SMALL_INPUT_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def sources_in(reads: Reads) -> set[str]:
    return {reads.source}.union(*map(sources_in, reads.then))


def get_extract_sources(extract_names) -> set[str]:
    return set().union(
        *[sources_in(EXTRACT_DEPENDENCIES[name]()) for name in extract_names]
    )


def mutate_sources(tables: dict, sources: set[str]) -> dict:
    """Delete about 10% of each source's rows, and update another 10% with about half the values of a random row."""
    rng, result = random.Random(0), dict(tables)
    for source in sorted(sources):
        table = TABLE_BY_SOURCE.get(source, source)
        source_rows = [row for row in result[table] if row.get("src", source) == source]
        result[table] = [
            row for row in result[table] if row.get("src", source) != source
        ]
        key_column = (
            "id"
            if table in ("lookups", "workflow_records")
            else next(iter(source_rows[0]))
        )
        for row in source_rows:
            random_value, sampled_row = rng.random(), rng.choice(source_rows)
            updates = {
                name: sampled_row[name]
                for name in row
                if name != key_column and random_value < 0.2 and rng.random() < 0.5
            }
            result[table] += [row | updates] * (random_value > 0.1)
    return result


def reference_extracts(input_dir) -> dict[tuple[str, int], dict]:
    specs = get_sql_specs()
    rows = (
        (name, row)
        for name in MAINTAINED
        for row in query_duckdb(input_dir, specs[name])
    )
    return {
        (name, row[RESOURCES[name].key]): {
            k: v for k, v in row.items() if v is not None
        }
        for name, row in rows
    }


@pytest.fixture(scope="module")
def tables(data_dir):
    return {
        name: pq.read_table(data_dir / f"sf0.001/{name}.parquet").to_pylist()
        for name in DATABASE_TABLES
    }


@pytest.mark.parametrize("name", EXTRACT_DEPENDENCIES)
def test_declared_dependencies_match_sources_read_by_extract(
    spark, snapshot_of, name, monkeypatch
):
    accessed_sources = set()
    original_getitem = Snapshot.__getitem__
    monkeypatch.setattr(
        Snapshot,
        "__getitem__",
        lambda snapshot, source: accessed_sources.add(source)
        or original_getitem(snapshot, source),
    )
    RESOURCES[name].extract(Snapshot.from_folder(spark, snapshot_of()))
    assert accessed_sources - set(TABLE_BY_SOURCE.values()) == sources_in(
        EXTRACT_DEPENDENCIES[name]()
    )


@pytest.fixture
def clinic(spark, snapshot_of):
    """Return a snapshot with two patients of one doctor.

    Prescriptions 1 and 2 share an order number after normalization; 3 to 5 have blank order numbers.
    """
    order_numbers = {1: "A", 2: "a ", 3: "", 4: "", 5: " "}
    input_dir = snapshot_of(
        users=[
            {"uid": uid, "usertype": "patient", "ulname": "Doe", "ufname": "Jo"}
            for uid in (7, 8, 9)
        ],
        enc=[
            {"encounterid": encounter_id, "patientid": encounter_id + 6, "doctorid": 9}
            for encounter_id in (1, 2)
        ],
        telenc=[{"id": 1, "encounterid": 1, "pmcid": 3}],
        pharmacy=[{"id": 3, "name": "Corner"}],
        oldrxmain=[
            {"oldrxid": rx_id, "encounterid": 1, "rxorderno": order_number}
            for rx_id, order_number in order_numbers.items()
        ],
    )
    return Snapshot.from_folder(spark, input_dir)


def reach(snapshot: Snapshot, batch: ChangeBatch) -> list[list[int]]:
    new_snapshot = batch.applied_to(snapshot)
    return [
        [
            key
            for (key,) in values(
                find_affected_records(name, new_snapshot, batch), "recordid"
            )
        ]
        for name in MAINTAINED
    ]


def test_changes_affect_only_records_linked_to_old_or_new_values(clinic):
    ticket_df = clinic["telenc"]
    doctor_df = clinic["users"].filter("uid = 9")
    prescriptions_df = clinic["oldrxmain"]
    reassigned_df = ticket_df.replace(1, 2, "encounterid")
    assert reach(
        clinic, ChangeBatch.of(updated={"telenc": (ticket_df, reassigned_df)})
    ) == [[1, 2], [], []]
    assert reach(
        clinic, ChangeBatch.of(updated={"telenc": (ticket_df, ticket_df)})
    ) == [[], [], []]
    assert reach(clinic, ChangeBatch.of(deleted={"pharmacy": clinic["pharmacy"]})) == [
        [1],
        [],
        [],
    ]
    assert reach(
        clinic,
        ChangeBatch.of(
            updated={"users": (doctor_df, doctor_df.fillna("1", "upphone"))}
        ),
    ) == [[], [], []]
    assert reach(
        clinic,
        ChangeBatch.of(
            deleted={"oldrxmain": prescriptions_df.filter("oldrxid IN (2, 3)")}
        ),
    )[2] == [1, 2, 3]
    assert reach(
        clinic,
        ChangeBatch.of(deleted={"oldrxmain": prescriptions_df.filter("oldrxid > 3")}),
    )[2] == [3, 4, 5]
    with pytest.raises(SchemaError, match="pmcid"):
        ChangeBatch.of(inserted={"telenc": ticket_df.drop("pmcid")})
    with pytest.raises(ValueError, match="tickets"):
        ChangeBatch.of(inserted={"tickets": ticket_df})


def test_refresh_is_atomic_and_idempotent(spark, clinic, tmp_path, monkeypatch):
    def rename_patient(patient: int) -> tuple[Snapshot, ChangeBatch]:
        patient_df = clinic["users"].filter(f"uid = {patient}")
        batch = ChangeBatch.of(
            updated={"users": (patient_df, patient_df.replace("Doe", "Roe"))}
        )
        return batch.applied_to(clinic), batch

    def read_patient_names() -> list:
        return [
            [name for _, name in values(extracts.read(resource), "encounterid name")]
            for resource in (ENCOUNTERS, VISITS)
        ]

    extracts = MaintainedExtracts(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert
    extracts.load(clinic)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda *args, **kwargs: original_upsert(*args, **kwargs) or 1 / 0,
        )
        extracts.refresh(*rename_patient(7))
    assert read_patient_names() == [["Doe, Jo", "Doe, Jo"]] * 2

    for expected_changes in (1, 0):
        extracts.refresh(*rename_patient(8))
        assert read_patient_names() == [["Doe, Jo", "Roe, Jo"]] * 2
        assert [values(extracts.reached(name), "recordid") for name in MAINTAINED] == [
            [(2,)],
            [(2,)],
            [],
        ]
        assert [extracts.changes(name).count() for name in MAINTAINED] == [
            expected_changes,
            expected_changes,
            0,
        ]
    assert extracts.read(MEDICATIONS).count() == 5
    with pytest.raises(ValueError, match="as of 2027"):
        MaintainedExtracts(spark, str(tmp_path), date(2027, 1, 1)).refresh(
            clinic, ChangeBatch.of()
        )


@pytest.mark.parametrize("plan", [{}, LARGE_INPUT_CONF], ids=["small", "as if large"])
def test_snapshot_diff_detects_duplicate_count_null_position_and_microsecond_changes(
    spark, snapshot_of, plan
):
    def make_snapshot(name_column: str, modified_at: str, num_copies: int) -> Snapshot:
        users = [
            {"uid": 1, name_column: "Doe"},
            {"uid": 2, "textconfig": [{"datemodified": at(modified_at)}]},
            {"uid": 3},
        ]
        return Snapshot.from_folder(
            spark, snapshot_of(users=users, diagnosis=[{"encounterid": 1}] * num_copies)
        )

    old_snapshot = make_snapshot("ulname", "2026-01-01", 3)
    new_snapshot = make_snapshot("ufname", "2026-01-01 00:00:00.000001", 1)
    with settings(spark, plan):
        batch = ChangeBatch.between(
            old_snapshot, new_snapshot, ["users", "chart_entries", "enc"]
        )
    assert values(batch.rows_of("users"), "uid change") == [
        (1, -1),
        (1, 1),
        (2, -1),
        (2, 1),
    ]
    assert values(batch.rows_of("diagnosis"), "encounterid change") == [(1, -2)]
    assert batch.rows_of("social") is None and batch.rows_of("enc") is None
    for table in ("users", "chart_entries"):
        assert_same_records(
            records(batch.applied_to(old_snapshot)[table]), records(new_snapshot[table])
        )


@pytest.mark.parametrize("patients", [3, 250], ids=["listed keys", "joined keys"])
def test_changes_via_multiple_foreign_keys_scan_referencing_table_once(
    spark, snapshot_of, patients
):
    visits = [
        {"encounterid": encounter_id, "patientid": encounter_id + 1000, "doctorid": 9}
        for encounter_id in range(300)
    ]
    visits += [
        {"encounterid": 300, "patientid": None, "doctorid": 1000},
        {"encounterid": 301, "facilityid": 5},
        {"encounterid": 301, "facilityid": 5},
        {"encounterid": 302, "patientid": 5, "facilityid": 1000},
        {"encounterid": 303},
    ]
    users = [{"uid": uid} for uid in (None, *range(1000, 1000 + patients))]
    snapshot = Snapshot.from_folder(
        spark, snapshot_of(enc=visits, users=users, edi_facilities=[{"id": 5}])
    )
    batch = ChangeBatch.of(
        inserted={name: snapshot[name] for name in ("users", "edi_facilities")}
    )
    with settings(spark, LARGE_INPUT_CONF):
        affected_df = find_affected_records(VISITS, snapshot, batch)
        assert get_physical_plan(affected_df).count("/enc.parquet") == 1
        assert values(affected_df, "recordid") == [
            (key,) for key in (*range(patients), 300, 301)
        ]


def test_initial_load_writes_each_row_once_and_reports_inserts(
    spark, snapshot_of, tmp_path
):
    visits = [
        {"encounterid": encounter_id, "reason": "Cough"}
        for encounter_id in (1, 2, 2, None)
    ]
    snapshot = Snapshot.from_folder(spark, snapshot_of(enc=visits))
    extracts = MaintainedExtracts(spark, str(tmp_path), resources=[VISITS])
    extracts.load(snapshot)
    assert sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ) == len(visits)
    assert values(extracts.changes(VISITS), "recordid operation changed_columns") == [
        (key, "insert", []) for key in (None, 1, 2, 2)
    ]
    assert_same_records(
        records(extracts.changes(VISITS).select("row.*")),
        records(RESOURCES[VISITS].extract(snapshot)),
    )
    extracts.load(Snapshot.from_folder(spark, snapshot_of(enc=visits[1:])))
    assert values(extracts.changes(VISITS), "recordid operation") == [(1, "delete")]


def test_sources_of_large_stacked_table_are_scanned_separately(spark, snapshot_of):
    tickets = [
        {"id": 1, "encounterid": None},
        {"id": 2, "message": ""},
        {"id": 2, "message": ""},
    ]
    input_dir = snapshot_of(
        telenc=tickets,
        encstatushistory=[{"id": 3}],
        referral=[{"id": 4}],
        workflow_records=[{}],
    )
    raw_snapshot = Snapshot.from_folder(spark, input_dir)
    empty_snapshot = Snapshot.from_folder(spark, snapshot_of())
    with settings(spark, LARGE_INPUT_CONF):
        filtered_snapshot, filtered_empty_snapshot = filter_to_sources(
            [raw_snapshot, empty_snapshot], ["enc", "telenc", "encstatushistory"]
        )
    tickets_df = filtered_snapshot["telenc"]
    assert_same_records(records(tickets_df), records(raw_snapshot["telenc"]))
    assert sum_plan_metric(tickets_df, "Scan", "numOutputRows") == len(tickets)
    assert values(filtered_snapshot["workflow_records"], "id") == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]
    assert filtered_empty_snapshot["telenc"].count() == 0
