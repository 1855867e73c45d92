"""Tests for snapshot readers, shared storage and KeyedTable. All rows are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom import Snapshot
from chartloom.extracts.patients import PREFERENCES
from chartloom.sources.keyed_table import KeyedTable
from chartloom.sources.readers import jdbc_reader
from chartloom.sources.schemas import SchemaError
from chartloom.sources.sinks import read_table, write_table
from chartloom.sources.storage import RollingCheckpoint, get_checkpoint_root, stage
from tests.support import (
    assert_same_records,
    get_physical_plan,
    records,
    create_df,
    values,
)


@pytest.fixture(scope="module")
def given(spark, data_dir) -> Snapshot:
    return Snapshot.from_folder(spark, str(data_dir / "sf0.001"))


def test_schema_error_lists_every_missing_or_mistyped_column(spark, given):
    users_df = (
        given.stored("users").drop("dob").withColumn("uid", F.col("uid").cast("string"))
    )
    users_df = users_df.withColumn(
        "textconfig", F.transform("textconfig", lambda entry: entry.dropFields("labs"))
    )
    with pytest.raises(SchemaError) as exc_info:
        Snapshot.from_frames(spark, {"users": users_df.withColumn("race", F.lit(1))})[
            "users"
        ]
    for message in (
        "uid is string, expected bigint",
        "dob is missing",
        "textconfig.labs is missing",
        "race is int",
    ):
        assert message in str(exc_info.value)


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_other_file_formats_return_same_rows(spark, given, tmp_path, file_format):
    given.stored("users").write.format(file_format).save(
        f"{tmp_path}/users.{file_format}"
    )
    converted_snapshot = Snapshot.from_folder(spark, str(tmp_path), file_format)
    assert_same_records(
        records(PREFERENCES.extract(converted_snapshot)),
        records(PREFERENCES.extract(given)),
    )


def test_jdbc_reader_partitions_by_key_range(spark, monkeypatch):
    """DataFrameReader.load is stubbed to record its options, so no database is needed."""
    load_calls = []

    def fake_load(_reader, **options):
        load_calls.append(options)
        return spark.sql(
            "SELECT 5, 90"
            if "MIN(uid)" in options["dbtable"]
            else "SELECT 'Example' AS name, 1 AS uid"
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    jdbc_reader(
        spark, "jdbc:example:made-up", "clinic", connections=4, fetchsize="500"
    )("users")
    partition_options = {
        "partitionColumn": "uid",
        "lowerBound": 5,
        "upperBound": 90,
        "numPartitions": 4,
    }
    assert (
        partition_options
        | {"format": "jdbc", "dbtable": "clinic.users", "fetchsize": "500"}
    ).items() <= load_calls[-1].items()


def test_source_scan_uses_predicate_pushdown_and_column_pruning(given):
    plan = get_physical_plan(given["allergies"].select("name"))
    assert "EqualTo(src,allergies)" in plan
    assert "ReadSchema: struct<src:string,name:string>" in plan


def test_staging_uses_checkpoint_dir_which_is_required_on_cluster(spark):
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )

    def make_cluster_session(conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Snapshot.from_frames(make_cluster_session({}), {})


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.advance(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert values(checkpoint.advance(first_df.selectExpr("id * 2 AS id")), "id") == [
        (0,),
        (2,),
        (4,),
    ]
    assert not first_file.exists()


def test_write_table_is_atomic_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("made-up file that someone else put here")
    write_table(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        write_table(
            spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) AS id"),
            str(tmp_path),
        )
    assert read_table(spark, str(tmp_path)).count() == 1
    write_table(spark.range(2), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 2
    assert (tmp_path / "notes.txt").exists() and (tmp_path / "v000001").exists()


@pytest.fixture
def prices(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("key int, price int"),
        ["key"],
        compact_every=2,
    )


def test_upsert_updates_and_deletes_rows_and_ignores_replayed_batches(spark, prices):
    assert prices.read().count() == 0
    batches = [
        [(1, 10), (2, 20), (None, 5)],
        [(2, 21), (3, 30)],
        [(1, None)],
        [(None, 6)],
    ]
    for batch_id, rows in [*enumerate(batches), (1, [(2, 99)])]:
        prices.upsert(
            create_df(spark, "key int, price int", rows),
            batch_id,
            delete_where="price IS NULL",
        )
    assert values(prices.read(), "key price") == [(None, 6), (2, 21), (3, 30)]
    assert values(prices.read(through_batch=0), "key price") == [
        (None, 5),
        (1, 10),
        (2, 20),
    ]
    superseded = [Path(path).parent.name[-9:] for path in prices.superseded()]
    assert superseded == ["0-changes", "1-changes", "2-changes"]


def test_failed_upsert_leaves_table_unchanged(spark, prices):
    prices.upsert(spark.sql("SELECT 1 AS key, 10 AS price"), 0)
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('stopped'), 99) AS price"
    )
    with pytest.raises(PySparkException, match="stopped"):
        prices.upsert(failing_df, 1)
    assert values(prices.read(), "key price") == [(1, 10)]
    prices.upsert(spark.sql("SELECT 1 AS key, 11 AS price"), 1)
    assert values(prices.read(), "key price") == [(1, 11)]
