"""Tests for load, export and merge jobs: output, failure handling and idempotency. All rows are synthetic."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from chartloom import Snapshot, read_table
from chartloom.operators.sizing import SMALL_INPUT_BYTES
from chartloom.payloads.captures import payload_ingest
from chartloom.plans.change_feed import change_feed
from chartloom.plans.cohort_export import export_charts
from chartloom.plans.social_merge import (
    open_answer_table,
    upsert_answers,
    social_history_merge,
)
from chartloom.plans.source_load import source_load
from chartloom.sources.schemas import DATABASE_TABLES, SchemaError
from tests.support import (
    at,
    settings,
    create_df,
    values,
    write_snapshot,
)


def test_load_writes_nothing_if_any_table_fails_schema_validation(
    spark, snapshot_of, tmp_path
):
    valid_snapshot = Snapshot.from_folder(spark, snapshot_of())
    table_dfs = {name: valid_snapshot.stored(name) for name in DATABASE_TABLES} | {
        "lookups": valid_snapshot.stored("lookups").drop("code")
    }
    with pytest.raises(SchemaError, match="lookups .* column code is missing"):
        source_load(spark, Snapshot.from_frames(spark, table_dfs), str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("job", "tables"),
    [(source_load, DATABASE_TABLES), (payload_ingest, ["api_payloads"])],
)
def test_loads_read_each_raw_table_once(
    spark, data_dir, tmp_path, monkeypatch, job, tables
):
    input_files, original_parquet = [], DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        input_files.extend(writer._df.inputFiles())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    input_files += job(spark, data_dir / "sf0.001", str(tmp_path)).inputFiles()
    assert sorted(
        Path(file).stem for file in input_files if "sf0.001" in file
    ) == sorted(tables)
    assert not list(tmp_path.rglob("_scratch*"))


def test_export_accepts_any_patient_id_dataframe_as_cohort(
    spark, snapshot_of, tmp_path
):
    entries = [
        {"patientid": patient, "name": f"Entry of {patient}"} for patient in (7, 8)
    ]
    snapshot = Snapshot.from_folder(
        spark, snapshot_of(allergies=entries, problemlist=entries)
    )
    exported_df = export_charts(
        snapshot,
        create_df(spark, "patientid bigint", [(7,), (7,), (9,)]),
        str(tmp_path),
    )
    assert values(exported_df, "section ordinal label") == [
        ("allergy", 1, "Entry of 7"),
        ("history", 1, "Entry of 7"),
    ]
    assert values(read_table(spark, f"{tmp_path}/cohort"), "patientid") == [(7,), (9,)]


def test_upsert_answers_ignores_stale_rows_and_is_idempotent(spark, tmp_path):
    table = open_answer_table(spark, str(tmp_path))
    schema = table.read().schema.toDDL()
    newer_df = create_df(spark, schema, [(7, 1, at("2026-06-01"), 2, False, "No")])
    older_df = create_df(
        spark,
        schema,
        [(7, 1, at("2025-06-01"), 9, True, "Daily"), (7, 2, None, 9, True, "Walks")],
    )
    for batch_df in (newer_df, older_df, older_df):
        upsert_answers(table, batch_df)
    assert values(table.read(), "itemid socialvalue") == [(1, "No"), (2, "Walks")]


def test_second_merge_applies_newer_answers(spark, tmp_path):
    def run_merge(*answers: str) -> list[tuple]:
        visits = [
            {"encounterid": n, "patientid": 7, "encdate": at(f"{2025 + n}-06-01")}
            for n in range(len(answers))
        ]
        answer_rows = [
            {"encounterid": n, "itemid": 4, "propid": 83, "notes": text}
            for n, text in enumerate(answers)
        ]
        input_dir = write_snapshot(
            tmp_path / "in", {"enc": visits, "social": answer_rows}
        )
        return values(
            social_history_merge(spark, input_dir, f"{tmp_path}/out"),
            "socialvalue previousvalue outcome",
        )

    assert run_merge("Daily") == [("Daily", "Daily", "unchanged")]
    assert run_merge("Daily", "Never") == [("Never", "Daily", "update")]


def test_change_feed_detects_null_key_changes_on_large_input(spark, snapshot_of):
    monday = date(2026, 6, 1)
    rule = {
        "setid": 1,
        "weekday": 1,
        "startdate": monday,
        "enddate": monday,
        "deleteflag": 0,
    }
    old_dir, new_dir = (
        snapshot_of(schedule_rules=[rule, rule | {"totalvisits": capacity}])
        for capacity in (1, 2)
    )
    with settings(spark, {SMALL_INPUT_BYTES: 0}):
        feed_df = change_feed(spark, new_dir, old_dir, resources=["slot_extract"])
    assert values(feed_df, "recordid operation") == [(None, "delete"), (None, "insert")]
