"""Helpers for building small snapshots and comparing results."""

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.sources.payload_files import RECORD_ID_COLUMNS
from chartloom.sources.schemas import TABLE_BY_SOURCE, TABLES

at = datetime.fromisoformat


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the table's declared schema. Optional columns are included only if a row uses one."""
    table_spec = TABLES[table]
    used_columns = {name for row in rows for name in row}
    assert used_columns <= set(
        table_spec.schema.names
    ), f"{table} has no {used_columns - set(table_spec.schema.names)}"
    schema = (
        table_spec.required
        if used_columns <= set(table_spec.required.names)
        else table_spec.schema
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_snapshot(directory: Path, rows: Mapping[str, list[dict]]) -> str:
    """Write all snapshot tables and return the directory path. ``rows`` is keyed by table or source name."""
    for table in TABLES:
        source_rows = [
            {**row, "src": name}
            for name in rows
            if TABLE_BY_SOURCE.get(name) == table
            for row in rows[name]
        ]
        write_rows(
            directory / f"{table}.parquet", table, [*rows.get(table, []), *source_rows]
        )
    return str(directory)


def make_payload_row(
    capture_id: int, payload: object, resource: str = "patient", record: int | None = 7
) -> dict:
    """Build an ``api_payloads`` row. The payload is serialized to JSON unless it is a string or None."""
    payload_text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    record_key = {RECORD_ID_COLUMNS.get(resource, "patientid"): record}
    return {
        "captureid": capture_id,
        "resource": resource,
        "capturedat": at("2026-06-01"),
        "payload": payload_text,
        **record_key,
    }


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def values(df: DataFrame, columns: str) -> list[tuple]:
    """Collect the space-separated ``columns`` as tuples, in Spark's ascending sort order."""
    return [
        tuple(row)
        for row in df.select(*columns.split()).orderBy(*columns.split()).collect()
    ]


def read_json_lines(directory: Path) -> list:
    """Parse all Spark part files under a directory as JSON Lines."""
    return [
        json.loads(line)
        for path in sorted(directory.rglob("part-*"))
        for line in path.read_bytes().splitlines()
    ]


def query_duckdb(directory: str | Path, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_path in Path(directory).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that both lists have the same rows and columns, ignoring row order and floating-point rounding."""

    def sort_key(record: dict) -> str:
        return repr(
            [value for value in record.values() if not isinstance(value, float)]
        )

    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else type(a) is type(b) and a == b
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"(actual, expected) {mismatches} in {actual_row}; {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, it reflects adaptive query execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Sum a metric over the plan nodes whose name starts with ``node_prefix``. Call this after ``collect``."""

    def sum_subtree(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_subtree(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows via Arrow, which avoids starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
