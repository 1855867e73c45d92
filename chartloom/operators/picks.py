"""Select one row per key.

These operators use aggregates rather than window functions: map-side partial aggregation reduces each group
to one candidate, so a hot key shuffles only one row per task. Nulls sort lowest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, case_when


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Return the ``keys`` and ``columns`` of the last row in each group, ordered by ``order_by``."""
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Return the ``keys`` and ``columns`` of the first row in each group, ordered by ``order_by``."""
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*columns), F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def select_best_matches(
    candidate_pairs: DataFrame,
    keys: Sequence[str],
    tiers: Sequence[Column],
    order_by: Sequence[ColumnOrName],
    /,
    **output_cols: Column,
) -> DataFrame:
    """Select the best match per key from candidates that are already joined to their target row.

    A pair's ``tier`` is the index of the first true condition in ``tiers``, or ``len(tiers)`` if none is true;
    conditions may reference both sides of the join. The lowest tier is preferred, then the last row by ``order_by``.
    Each output column is selected independently, in a single pass, from the pairs where its value is not null.
    """
    tier = case_when(
        [(condition, index) for index, condition in enumerate(tiers)], len(tiers)
    )
    rank = F.struct(-F.col("tier"), *order_by)
    best_values = [
        F.max_by(value, F.when(value.isNotNull(), rank)).alias(name)
        for name, value in output_cols.items()
    ]
    return candidate_pairs.withColumn("tier", tier).groupBy(*keys).agg(*best_values)
