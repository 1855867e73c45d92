"""Helpers for building projections and conditional expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [col(column).alias(name) for name, column in columns.items()]


def project(frame: DataFrame, /, *kept: str, **computed: ColumnOrName) -> DataFrame:
    """Select the ``kept`` columns (each argument may list several, space-separated), then the ``computed`` ones."""
    return frame.select(*" ".join(kept).split(), *alias_columns(**computed))


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(otherwise)


def is_true(condition: Column) -> Column:
    """Convert ``condition`` to a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a column's expression into every filter that references it, but stops at a generator.
    """
    return F.explode_outer(F.array(expression))
