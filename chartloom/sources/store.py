"""Serving store for a snapshot: one catalog table per source, laid out to minimize the data scanned per request.

- Rows are bucketed by their parent key, so a key lookup reads a single bucket. All tables have the same bucket
  count, so an encounter's child tables join to ``enc`` without a shuffle.
- Files are sorted by a secondary key, and every key column has Parquet Bloom filters, enabling row group skipping.
- ``enc`` is partitioned by month, and prescriptions include a precomputed, normalized order number for lookups.

The files are published as one numbered version, like any other output, and registered as external tables. The session
catalog is therefore enough, with no metastore service: ``open_store`` re-registers the tables in any later session.
"""

import json
import uuid
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from chartloom.concurrency import run_concurrently
from chartloom.functions.columns import case_when
from chartloom.functions.dates import MIN_VALID_DATE, is_valid_date, is_within_dates
from chartloom.functions.text import match_key
from chartloom.operators.joins import KeyFilter, filter_by_keys
from chartloom.operators.sizing import estimate_input_bytes, get_shuffle_partitions
from chartloom.sources.schemas import DATABASE_TABLES, TABLE_BY_SOURCE, TABLES
from chartloom.sources.sinks import current_version, publish
from chartloom.sources.snapshot import Snapshot
from chartloom.sources.storage import ensure_directory, read_text, write_text

# Partition value for encounters whose date is null or a placeholder.
UNDATED_PARTITION = "undated"

ROW_GROUP_BYTES = 32 * 1024 * 1024

# The default bucket count is the largest table's size divided by this target, rounded up to a power of two.
_TARGET_BUCKET_BYTES = 1024 * 1024 * 1024
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 1 << 16

_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table: bucket column, sort column, Bloom filter columns and partition column."""

    bucket: str | None
    order: str
    filters: str
    partition: str | None = None


# In a stacked table, ``_owner`` copies each row's parent key, so a single write buckets every source by its own key.
TABLE_LAYOUTS = {
    "enc": TableLayout(
        "encounterid", "patientid", "encounterid patientid doctorid", "visitmonth"
    ),
    "users": TableLayout("uid", "uid", "uid updid"),
    "insurancedetail": TableLayout("pid", "id", "id pid"),
    "schedule_rules": TableLayout("userid", "userid", "userid"),
    "labdata": TableLayout("encounterid", "reportid", "reportid encounterid"),
    "oldrxmain": TableLayout("encounterid", "oldrxid", "oldrxid encounterid orderkey"),
    "assessment_rx_history": TableLayout("oldrxid", "oldrxid", "oldrxid"),
    "order_details": TableLayout("_owner", "_owner", "reportid oldrxid", "stored_as"),
    "chart_entries": TableLayout(
        "_owner", "_owner", "patientid encounterid", "stored_as"
    ),
    "workflow_records": TableLayout(
        "_owner", "id", "id patientid encounterid", "stored_as"
    ),
    "lookups": TableLayout(None, "id", "", "stored_as"),
}


def _get_owner_columns(table: str) -> dict[str, str | None]:
    """Map a stacked table's catalog tables to their parent key columns. The last entry is for undeclared sources."""
    spec = TABLES[table]
    owner_columns = {
        name: source.owner or spec.owner for name, source in spec.sources.items()
    }
    return owner_columns | {f"{table}_undeclared": spec.owner}


def _with_layout_columns(df: DataFrame, table: str) -> DataFrame:
    """Add the derived layout columns and cast scalars to their declared types, as bucket hashes depend on type."""
    input_columns = {name.lower() for name in df.columns}
    src = F.col("src")
    scalar_fields = [
        field
        for field in TABLES[table].schema
        if field.name in input_columns and isinstance(field.dataType, AtomicType)
    ]
    exprs: dict[str, Column] = {
        field.name: F.col(field.name).cast(field.dataType) for field in scalar_fields
    }
    if table == "enc":
        month = F.date_format(F.to_date("encdate"), "yyyy-MM")
        exprs["visitmonth"] = F.when(is_valid_date("encdate"), month).otherwise(
            UNDATED_PARTITION
        )
    elif table == "oldrxmain":
        exprs["orderkey"] = match_key("rxorderno")
    elif TABLES[table].sources:
        *source_owners, (undeclared_table, default_owner) = _get_owner_columns(
            table
        ).items()
        exprs["stored_as"] = F.when(src.isin(*TABLES[table].sources), src).otherwise(
            undeclared_table
        )
        if default_owner:
            owner = case_when(
                [(src == name, F.col(column)) for name, column in source_owners],
                F.col(default_owner),
            )
            exprs["_owner"] = owner.cast("long")
    return df.withColumns(exprs)


def repartition_for_write(df: DataFrame, table: str, buckets: int) -> DataFrame:
    """Rebalance rows by partition and bucket, and add the layout columns. Skewed buckets are split across tasks.

    The layout columns can be recomputed from each row, so a single integer key replaces them during the shuffle.
    """
    layout = TABLE_LAYOUTS[table]
    layout_df = _with_layout_columns(df, table)
    input_columns = {name.lower() for name in df.columns}
    bucket_id = F.pmod(F.hash(layout.bucket or F.lit(0)), buckets)
    keyed_df = layout_df.withColumn(
        "_place", F.hash(layout.partition, bucket_id) if layout.partition else bucket_id
    )
    rebalanced_df = keyed_df.drop(
        *[name for name in layout_df.columns if name.lower() not in input_columns]
    ).hint("rebalance", "_place")
    return _with_layout_columns(rebalanced_df.drop("_place"), table)


def _write_table(
    snapshot: Snapshot, table: str, version: str, buckets: int, row_group_bytes: int
) -> str:
    """Write a table in a single pass and return its read schema as DDL."""
    layout = TABLE_LAYOUTS[table]
    df = repartition_for_write(snapshot.stored(table), table, buckets)
    partition_columns = [layout.partition] if layout.partition else []
    options = {
        "path": f"{version}/{table}",
        "parquet.block.size": row_group_bytes,
        "parquet.bloom.filter.adaptive.enabled": True,
        **{
            f"parquet.bloom.filter.enabled#{column}": True
            for column in layout.filters.split()
        },
        **{
            f"parquet.bloom.filter.candidates.number#{column}": 10
            for column in layout.filters.split()
        },
    }
    writer = (
        df.write.format("parquet").options(**options).partitionBy(*partition_columns)
    )
    if layout.bucket:
        # Spark only supports bucketed writes to catalog tables. This one is external, so dropping it keeps the files.
        temp_table = f"chartloom_writing_{uuid.uuid4().hex}"
        writer.bucketBy(buckets, layout.bucket).sortBy(layout.order).saveAsTable(
            temp_table
        )
        snapshot.spark.sql(f"DROP TABLE {temp_table}")
    else:
        writer.save()
    return df.drop("_owner", "stored_as").schema.toNullable().toDDL()


def _estimate_bucket_count(snapshot: Snapshot) -> int:
    """Estimate the bucket count from the largest table's size, or from the shuffle partition count if unknown."""
    max_table_bytes = max(
        estimate_input_bytes(snapshot.stored(table)) for table in DATABASE_TABLES
    )
    target_buckets = (
        get_shuffle_partitions(snapshot["enc"])
        if max_table_bytes >= 1 << 62
        else -(-max_table_bytes // _TARGET_BUCKET_BYTES)
    )
    return min(
        1 << (max(target_buckets, _FEWEST_BUCKETS) - 1).bit_length(), _MOST_BUCKETS
    )


def write_store(
    snapshot: Snapshot,
    folder: str,
    buckets: int | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> str:
    """Publish all rows of the database tables, unchanged, as the next version under ``folder``, and return its path.

    All schemas are validated before anything is written, and a failed run leaves the previous version current.
    """
    spark = snapshot.spark
    run_concurrently(
        spark, [partial(snapshot.stored, table) for table in DATABASE_TABLES]
    )
    buckets = buckets or _estimate_bucket_count(snapshot)

    def write_version(version: str) -> None:
        tasks = [
            partial(_write_table, snapshot, table, version, buckets, row_group_bytes)
            for table in DATABASE_TABLES
        ]
        ddl_by_table = dict(
            zip(DATABASE_TABLES, run_concurrently(spark, tasks), strict=True)
        )
        write_text(
            spark,
            f"{version}/{_MANIFEST_FILE}",
            json.dumps({"buckets": buckets, "columns": ddl_by_table}),
        )

    return publish(spark, folder, write_version)


def read_version(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    """Read a version's full tables directly from its files, bypassing the catalog, which may point to another."""
    ddl_by_table = json.loads(read_text(spark, f"{version}/{_MANIFEST_FILE}"))[
        "columns"
    ]
    return {
        table: spark.read.schema(ddl_by_table[table]).parquet(f"{version}/{table}")
        for table in ddl_by_table
    }


def _register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: str,
    layout: TableLayout,
    buckets: int,
) -> None:
    """Register ``path`` as an external table. Only external tables are replaced, as dropping them deletes no data."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} exists and is not an external table. Give the store a database of its own."
        )
    partition_clause = (
        f"PARTITIONED BY ({layout.partition})" if layout.partition else ""
    )
    bucket_clause = (
        f"CLUSTERED BY ({layout.bucket}) INTO {buckets} BUCKETS"
        if layout.bucket
        else ""
    )
    location = ensure_directory(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} {bucket_clause} LOCATION '{location}'"
    )
    if layout.partition:
        spark.catalog.recoverPartitions(name)


class Store(Snapshot):
    """A snapshot backed by the tables in ``database``. Any job can read it; key lookups benefit from data skipping."""

    def __init__(self, spark: SparkSession, database: str, version: str):
        def read_from_catalog(table: str) -> DataFrame:
            catalog_tables = (
                _get_owner_columns(table) if TABLES[table].sources else [table]
            )
            df = reduce(
                DataFrame.union,
                [spark.table(f"{database}.{name}") for name in catalog_tables],
            )
            return df.drop("visitmonth", "orderkey")

        super().__init__(spark, read_from_catalog, origin=version)
        self.database = database

    def visits_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the encounters in the inclusive date range, scanning only the month partitions it overlaps."""
        if "enc" in self.replaced:
            return super().visits_between(start_date, end_date)
        partition_filter = F.col("visitmonth").between(
            start_date.isoformat()[:7], end_date.isoformat()[:7]
        )
        if start_date < MIN_VALID_DATE:
            partition_filter |= F.col("visitmonth") == UNDATED_PARTITION
        return (
            self._entered("enc")
            .filter(partition_filter & is_within_dates("encdate", start_date, end_date))
            .to(TABLES["enc"].schema)
        )

    def prescriptions_numbered(self, order_numbers: KeyFilter) -> DataFrame:
        """Return the prescriptions matching ``order_numbers``, using Bloom filters to skip row groups."""
        if "oldrxmain" in self.replaced:
            return super().prescriptions_numbered(order_numbers)
        return filter_by_keys(self._entered("oldrxmain"), "orderkey", order_numbers).to(
            TABLES["oldrxmain"].schema
        )

    def _source(self, name: str) -> DataFrame:
        spec = TABLES[TABLE_BY_SOURCE[name]]
        if TABLE_BY_SOURCE[name] in self.replaced:
            return super()._source(name)
        return self._entered(name).to(spec.schema).selectExpr(*spec.columns_of(name))

    def _entered(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


def open_store(spark: SparkSession, folder: str, database: str) -> Store:
    """Register the current version under ``folder`` as ``<database>.<source>`` tables and return the store."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"No complete store under {folder}.")
    manifest = json.loads(read_text(spark, f"{version}/{_MANIFEST_FILE}"))
    tasks = []
    for table, columns in manifest["columns"].items():
        catalog_tables = {table: (f"{version}/{table}", TABLE_LAYOUTS[table])}
        if TABLES[table].sources:
            owners = _get_owner_columns(table).items()
            catalog_tables = {
                name: (
                    f"{version}/{table}/stored_as={name}",
                    TableLayout(owner, "", ""),
                )
                for name, owner in owners
            }
        tasks += [
            partial(
                _register_external_table,
                spark,
                f"{database}.{name}",
                path,
                columns,
                layout,
                manifest["buckets"],
            )
            for name, (path, layout) in catalog_tables.items()
        ]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    run_concurrently(spark, tasks)
    return Store(spark, database, version)
