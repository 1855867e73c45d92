"""Equi-joins for enriching rows. Nothing is broadcast without a size check; Spark decides from measured sizes."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, col, project
from chartloom.operators.key_sets import KeySet, SharedKeySet
from chartloom.operators.sizing import (
    fits_broadcast,
    find_hot_groups,
    is_small,
    may_have_hot_group,
    get_shuffle_partitions,
)
from chartloom.sources.storage import stage

JoinKey = ColumnOrName | Sequence[ColumnOrName]

# Selects the records a job processes: one key, several keys, a single-column table of keys, or None for all.
KeyFilter = int | str | Iterable[int | str] | DataFrame | KeySet | None

_MAX_IN_LIST_KEYS = 200


def get_key_columns(key: JoinKey) -> list[ColumnOrName]:
    """Return a single-column or composite join key as a list of columns."""
    return [key] if isinstance(key, str | Column) else list(key)


def _join_lookup_table(
    how: str,
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    table_key: JoinKey,
    /,
    *kept: str,
    **computed: ColumnOrName,
) -> DataFrame:
    key_aliases = {
        f"_key{index}": key_col
        for index, key_col in enumerate(get_key_columns(table_key))
    }
    condition = [
        col(key_col) == F.col(alias)
        for key_col, alias in zip(get_key_columns(key), key_aliases, strict=True)
    ]
    return rows.join(
        project(table, *kept, **computed, **key_aliases), condition, how
    ).drop(*key_aliases)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    table_key: JoinKey,
    /,
    *kept: str,
    **computed: ColumnOrName,
) -> DataFrame:
    """Left-join columns from ``table`` where ``table_key`` equals ``key``; they are null for unmatched rows.

    ``kept`` and ``computed`` select the columns as in ``project``. They are evaluated before the join, once per
    table row, and only they are sent over the network. Duplicate keys in ``table`` duplicate the matching rows.
    """
    return _join_lookup_table("left", rows, table, key, table_key, *kept, **computed)


def lookup_required(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    table_key: JoinKey,
    /,
    *kept: str,
    **computed: ColumnOrName,
) -> DataFrame:
    """Like ``lookup``, but uses an inner join, so unmatched rows are dropped."""
    return _join_lookup_table("inner", rows, table, key, table_key, *kept, **computed)


def lookup_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: JoinKey,
    summary_key: JoinKey,
    /,
    *kept: str,
    **computed: ColumnOrName,
) -> DataFrame:
    """Like ``lookup``, for a table that was just aggregated by its join key, when ``rows`` may be skewed."""
    return lookup(
        rows,
        summary,
        key,
        [mask_partitioning(key_col) for key_col in get_key_columns(summary_key)],
        *kept,
        **computed,
    )


def lookup_unique(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    table_key: JoinKey,
    /,
    *kept: str,
    **computed: ColumnOrName,
) -> DataFrame:
    """Like ``lookup``, for heavily skewed ``rows`` and a table whose key is unique and has the same type as ``key``.

    Adaptive query execution cannot split a single map task's output, and misses skew in narrow rows that compress
    well. Rows with hot keys therefore skip the shuffle: the matching table rows, at most one per shuffle partition,
    are broadcast instead.
    """
    hot_key_hashes = (
        find_hot_groups(rows, get_key_columns(key)) if may_have_hot_group(rows) else []
    )
    if not hot_key_hashes:
        return lookup_summary(rows, table, key, table_key, *kept, **computed)
    is_hot = F.xxhash64(*get_key_columns(key)).isin(hot_key_hashes)
    hot_lookup_df = table.filter(
        F.xxhash64(*get_key_columns(table_key)).isin(hot_key_hashes)
    )
    hot_joined_df = lookup(
        rows.filter(is_hot),
        F.broadcast(hot_lookup_df),
        key,
        table_key,
        *kept,
        **computed,
    )
    return lookup_summary(
        rows.filter(~is_hot), table, key, table_key, *kept, **computed
    ).unionByName(hot_joined_df)


def lookup_sparse(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    table_key: JoinKey,
    /,
    *kept: str,
    **computed: ColumnOrName,
) -> DataFrame:
    """Like ``lookup``, when few ``rows`` have a match. A Bloom filter keeps the rest out of the shuffle."""
    if is_small(rows) or fits_broadcast(table):
        return lookup(rows, table, key, table_key, *kept, **computed)
    candidates_df, unmatched_df = KeySet(
        table.select(*get_key_columns(table_key))
    ).divide(rows, get_key_columns(key))
    return lookup(candidates_df, table, key, table_key, *kept, **computed).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot_hashes: Sequence[int],
    right_hot_hashes: Sequence[int] = (),
) -> DataFrame:
    """Inner-join two tables, salting each side's hot keys (from ``find_hot_groups``) across all shuffle partitions.

    The other side's rows for those keys are replicated once per salt value.
    """
    sides = [left, right]
    salt_cols = []
    num_partitions = get_shuffle_partitions(left)
    for side_index, hot_key_hashes in enumerate((left_hot_hashes, right_hot_hashes)):
        if hot_key_hashes:
            salt_cols.append(f"_tile{side_index}")
            num_salts = F.when(
                F.xxhash64(*keys).isin(list(hot_key_hashes)), num_partitions
            ).otherwise(1)
            # Hashing the partition id helps spread duplicate rows, and is deterministic across task retries.
            row_hash = F.xxhash64(F.spark_partition_id(), *sides[side_index].columns)
            sides[side_index] = sides[side_index].withColumn(
                salt_cols[-1], F.pmod(row_hash, num_salts).cast("int")
            )
            sides[1 - side_index] = sides[1 - side_index].withColumn(
                salt_cols[-1], F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
    return sides[0].join(sides[1], [*keys, *salt_cols]).drop(*salt_cols)


def mask_partitioning(key: ColumnOrName) -> Column:
    """Return an expression equal to ``key`` that Spark does not recognise as the table's existing partitioning.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. An
    aggregate joined on its own grouping key has no shuffle in between, so the hot key would stay in one task.
    """
    return F.greatest(key, key)


def filter_by_keys(rows: DataFrame, key: JoinKey, keys: KeyFilter) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys``. A composite key requires a table with the same number of columns.

    A list of keys is pushed down to the scan, and a table of keys is broadcast if it fits. Otherwise, large ``rows``
    are prefiltered with a Bloom filter before the semi-join, so shuffle size scales with the number of keys.
    Duplicate keys never duplicate rows.
    """
    if keys is None:
        return rows
    if not isinstance(keys := to_reusable_keys(keys), KeySet):
        return rows.filter(col(key).isin(keys))
    candidates_df = rows if is_small(rows) else keys.screen(rows, get_key_columns(key))
    return _join_lookup_table(
        "left_semi",
        candidates_df,
        keys.join_side(),
        key,
        [mask_partitioning(name) for name in keys.keys.columns],
    )


def filter_by_any_key(
    rows: DataFrame, references: Sequence[tuple[ColumnOrName, DataFrame]]
) -> DataFrame:
    """Keep the rows where any of several id columns matches its own table of keys, scanning ``rows`` once.

    Small key sets are pushed down to the scan, and larger ones are joined as in ``filter_by_keys``. A row may be
    returned once per matching id.
    """
    id_cols = [col(reference) for reference, _ in references]
    indexed_key_dfs = [
        keys_df.select(F.lit(index), keys_df[0].cast("long"))
        for index, (_, keys_df) in enumerate(references)
    ]
    key_set = KeySet(reduce(DataFrame.union, indexed_key_dfs), stored=True)
    collected_keys = key_set.keys.take(_MAX_IN_LIST_KEYS + 1)
    if len(collected_keys) <= _MAX_IN_LIST_KEYS:
        conditions = [
            id_col.isin(
                [key for key_index, key in collected_keys if key_index == index]
            )
            for index, id_col in enumerate(id_cols)
        ]
        return rows.filter(reduce(or_, conditions))
    exploded_df = rows.select(
        "*", F.posexplode(F.array(*id_cols)).alias("_place", "_id")
    )
    return filter_by_keys(exploded_df, ["_place", "_id"], key_set).drop("_place", "_id")


def to_reusable_keys(keys: KeyFilter) -> list[int | str] | KeySet | None:
    """Normalise ``keys`` to a form that can be reused across calls to ``filter_by_keys``."""
    if keys is None or isinstance(keys, KeySet):
        return keys
    if isinstance(keys, DataFrame):
        return KeySet(keys)
    return [keys] if isinstance(keys, int | str) else list(keys)


def _union_column_values(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [table.select(F.explode(F.array(*table.columns))) for table in tables],
    )


def collect_keys(*references: DataFrame) -> KeyFilter:
    """Return the values in all columns of ``references``, as a list if few enough for ``filter_by_keys`` pushdown."""
    values_df = _union_column_values(references)
    # Materialise the keys of large tables so they are scanned only once, even if there turn out to be few keys.
    key_set = SharedKeySet(values_df, stored=not is_small(values_df))
    collected_keys = key_set.keys.take(_MAX_IN_LIST_KEYS + 1)
    return (
        [key for (key,) in collected_keys]
        if len(collected_keys) <= _MAX_IN_LIST_KEYS
        else key_set.stored()
    )


def stage_for_reuse(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` for reuse by several steps, unless they are small enough that recomputing is cheaper."""
    return rows if is_small(rows) else stage(rows)


def filter_to_referenced(
    table: DataFrame, key: str, *references: DataFrame
) -> DataFrame:
    """Filter a large ``table`` to the rows whose ``key`` appears in any column of ``references``.

    Often only a small subset is referenced, such as the doctors among all people. Staging it gives Spark its actual
    size, so it is broadcast if it fits, which saves one shuffle of the referencing rows per foreign key.
    """
    if is_small(table):
        return table
    return stage(filter_by_keys(table, key, _union_column_values(references)))
