"""Batches of inserted, updated and deleted source rows.

Several sources have no primary key, so changes are stored as full rows with a signed count: an update retracts the
old row and inserts the new one. Offsetting changes cancel out when the counts of identical rows are summed.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from chartloom.concurrency import run_concurrently
from chartloom.functions.columns import ColumnOrName
from chartloom.operators.joins import filter_by_keys
from chartloom.operators.sizing import is_small
from chartloom.sources.schemas import TABLE_BY_SOURCE, TABLES, check_schema
from chartloom.sources.snapshot import Snapshot
from chartloom.sources.storage import stage

# Signed row count: positive for inserted copies of a row, negative for deleted ones.
CHANGE_COLUMN = "change"


def compute_net_change(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Sum the signed counts by ``columns`` and drop groups that net to zero."""
    return (
        df.groupBy(*columns)
        .agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN))
        .filter(F.col(CHANGE_COLUMN) != 0)
    )


def row_digest(schema: StructType, seed: int) -> Column:
    """Hash a full row, serializing complex types as JSON. Null flags are included because Spark's hash skips nulls."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    values = [
        (
            field.name
            if isinstance(field.dataType, AtomicType)
            else F.to_json(field.name, json_options)
        )
        for field in schema
    ]
    return F.xxhash64(F.lit(seed), *values, *map(F.isnull, schema.names))


def _with_change_sign(name: str, df: DataFrame, sign: int) -> DataFrame:
    """Conform the rows of a table or source to the table's declared schema and add ``sign`` as the change count."""
    table = TABLES[TABLE_BY_SOURCE.get(name, name)]
    required_schema = table.required
    if name in TABLE_BY_SOURCE:
        required_schema = StructType(
            [field for field in required_schema if field.name in table.columns_of(name)]
        )
        df = df.withColumn("src", F.lit(name))
    check_schema(name, df.schema, required_schema, table.optional)
    return df.to(table.schema).withColumn(CHANGE_COLUMN, F.lit(sign).cast("long"))


class ChangeBatch:
    """Net changes to a set of tables, materialized on construction so that repeated reads are consistent."""

    def __init__(self, changes_by_table: Mapping[str, DataFrame]):
        self._tables: dict[str, DataFrame] = {}
        self._touched: set[str] = set()
        if changes_by_table:
            spark = next(iter(changes_by_table.values())).sparkSession
            run_concurrently(
                spark,
                [
                    partial(self._store, table, df)
                    for table, df in changes_by_table.items()
                ],
            )

    @classmethod
    def of(
        cls,
        inserted: Mapping[str, DataFrame] | None = None,
        updated: Mapping[str, tuple[DataFrame, DataFrame]] | None = None,
        deleted: Mapping[str, DataFrame] | None = None,
    ) -> Self:
        """Build a batch from full change log rows, keyed by table or source. Updates are ``(before, after)`` pairs."""
        additions = [
            *(inserted or {}).items(),
            *((name, after) for name, (_, after) in (updated or {}).items()),
        ]
        removals = [
            *(deleted or {}).items(),
            *((name, before) for name, (before, _) in (updated or {}).items()),
        ]
        if unknown := {name for name, _ in additions + removals} - {
            *TABLES,
            *TABLE_BY_SOURCE,
        }:
            raise ValueError(
                f"Unknown tables or sources: {', '.join(sorted(unknown))}."
            )
        dfs_by_table = defaultdict(list)
        for sign, changes in ((1, additions), (-1, removals)):
            for name, df in changes:
                dfs_by_table[TABLE_BY_SOURCE.get(name, name)].append(
                    _with_change_sign(name, df, sign)
                )
        return cls(
            {table: reduce(DataFrame.union, dfs) for table, dfs in dfs_by_table.items()}
        )

    @classmethod
    def between(
        cls, old_snapshot: Snapshot, new_snapshot: Snapshot, tables: Iterable[str]
    ) -> Self:
        """Build a batch by diffing two snapshots. For large tables, only digests and changed rows are shuffled."""

        def find_candidate_changes(table: str) -> DataFrame:
            combined_df = _with_change_sign(table, old_snapshot[table], -1).union(
                _with_change_sign(table, new_snapshot[table], 1)
            )
            if is_small(combined_df):
                return combined_df
            digest, second_digest = (
                row_digest(TABLES[table].schema, seed) for seed in (0, 1)
            )
            changed_digests_df = compute_net_change(
                combined_df, digest.alias("digest"), second_digest.alias("second")
            )
            return filter_by_keys(
                combined_df, digest, changed_digests_df.select("digest")
            )

        tables = list(tables)
        candidate_dfs = run_concurrently(
            new_snapshot.spark,
            [partial(find_candidate_changes, table) for table in tables],
        )
        return cls(dict(zip(tables, candidate_dfs, strict=True)))

    def rows_of(self, source: str) -> DataFrame | None:
        """Return the old and new rows of a table or source with their ``change`` count, or None if it is unchanged."""
        if source not in self._touched:
            return None
        df = self._tables[TABLE_BY_SOURCE.get(source, source)]
        return df.filter(F.col("src") == source) if source in TABLE_BY_SOURCE else df

    def applied_to(self, snapshot: Snapshot) -> Snapshot:
        """Return ``snapshot`` with this batch applied, for callers that only have the previous snapshot."""

        def apply_changes(table: str, changes_df: DataFrame) -> DataFrame:
            columns = TABLES[table].schema.names
            exploded_df = changes_df.withColumn(
                "copy", F.explode(F.sequence(F.lit(1), F.abs(CHANGE_COLUMN)))
            )
            added_df, removed_df = (
                exploded_df.filter(F.col(CHANGE_COLUMN) * sign > 0).select(*columns)
                for sign in (1, -1)
            )
            return stage(snapshot[table].exceptAll(removed_df).union(added_df))

        changed_tables = {
            table: df for table, df in self._tables.items() if table in self._touched
        }
        return snapshot.narrowed(
            **{table: apply_changes(table, df) for table, df in changed_tables.items()}
        )

    def _store(self, table: str, changes_df: DataFrame) -> None:
        declared_sources = list(TABLES[table].sources)
        observation = Observation()
        source = (
            F.when(F.col("src").isin(declared_sources), F.col("src")).otherwise(table)
            if declared_sources
            else F.lit(table)
        )
        net_changes_df = compute_net_change(changes_df, *TABLES[table].schema.names)
        self._tables[table] = stage(
            net_changes_df.observe(observation, F.collect_set(source).alias("sources"))
        )
        if observation.get["sources"]:
            self._touched.update([table, *observation.get["sources"]])
