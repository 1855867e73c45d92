"""Operators on date intervals.

Rows are aggregated to one per key and day before any sort or collect, so group size is bounded by the
number of calendar days, even for skewed keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, is_true, project
from chartloom.functions.dates import date_literal
from chartloom.functions.json_values import json_object
from chartloom.functions.numbers import null_to_zero
from chartloom.operators.joins import lookup_summary, filter_by_keys

# Sentinel day number for open-ended intervals: later than any date, but small enough to add a gap without overflow.
_OPEN_END_DAY = 2**30

_BLOCK_DAYS = 32


def merge_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    start_col: ColumnOrName,
    end_col: ColumnOrName,
    *,
    reach_days: int,
) -> DataFrame:
    """Merge each key's date intervals into runs. A null ``end_col`` is open-ended; empty intervals are ignored.

    An interval extends a run if it starts at most ``reach_days`` after the run's latest end date. Returns the
    keys with ``ordinal``, ``first_day``, ``last_day`` (null if open-ended), the number of ``intervals``, and
    ``gap_days``, the number of uncovered days since the previous run.
    """
    start, end = F.col("_start"), F.col("_end")
    starts_df = (
        rows.select(
            *keys,
            F.unix_date(start_col).alias("_start"),
            F.coalesce(F.unix_date(end_col), F.lit(_OPEN_END_DAY)).alias("_end"),
        )
        .filter(start <= end)
        .groupBy(*keys, "_start")
        .agg(F.max(end).alias("_end"), F.count("*").alias("_rows"))
    )
    start_window = Window.partitionBy(*keys).orderBy("_start")
    previous_max_end = F.col("_covered")
    return (
        starts_df.withColumn(
            "_covered",
            F.max(end).over(start_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "ordinal",
            F.count_if(~is_true(start <= previous_max_end + reach_days))
            .over(start_window)
            .cast("int"),
        )
        .groupBy(*keys, "ordinal")
        .agg(
            F.date_from_unix_date(F.min(start)).alias("first_day"),
            F.date_from_unix_date(F.when(F.max(end) < _OPEN_END_DAY, F.max(end))).alias(
                "last_day"
            ),
            F.sum("_rows").alias("intervals"),
            F.min_by(start - previous_max_end - 1, start).alias("gap_days"),
        )
    )


def compute_overlap_depths(
    rows: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Split each key's covered days into segments with a constant number of overlapping intervals.

    An ``end_col`` that is null or ``date.max`` is open-ended. Returns the keys with ``first_day``, ``last_day``
    (null if open-ended) and the overlap count, ``intervals``.
    """
    exclusive_end = F.unix_date(F.nullif(end_col, date_literal(date.max))) + 1
    boundaries = F.array(
        json_object(day=F.unix_date(start_col), change=F.lit(1)),
        json_object(day=exclusive_end, change=F.lit(-1)),
    )
    deltas_df = (
        rows.select(*keys, F.inline(boundaries))
        .groupBy(*keys, "day")
        .agg(F.sum("change").alias("change"))
        .filter("day IS NOT NULL AND change <> 0")
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    return project(
        deltas_df,
        *keys,
        first_day=F.date_from_unix_date("day"),
        last_day=F.date_from_unix_date(F.lead("day").over(day_window) - 1),
        intervals=F.sum("change").over(day_window),
    ).filter("intervals > 0")


def _count_days_before(day: Column) -> Column:
    """Count the entries of the sorted ``_days`` array that precede ``day``, using binary search."""

    def search_step(index: Column, exponent: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get("_days", next_index - 1) < day, next_index).otherwise(index)

    return F.aggregate(
        F.sequence(F.ceil(F.log2(F.size("_days"))).cast("int"), F.lit(0)),
        F.lit(0),
        search_step,
    )


def _with_day_index_range(
    intervals: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *value_cols: str,
) -> DataFrame:
    """Add the key's ``_days`` and ``value_cols`` to each interval as date-sorted arrays, with its index range in them.

    The range is ``_from`` (inclusive) to ``_until`` (exclusive). The join is many-to-one, so skewed keys can be split.
    """
    daily_arrays_df = daily_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("day", *value_cols))).alias("_rows")
    )
    array_cols = {"_days": "_rows.day"} | {
        f"_{name}": f"_rows.{name}" for name in value_cols
    }
    end_index = F.when(F.isnull(end_col), F.array_size("_days")).otherwise(
        _count_days_before(F.date_add(end_col, 1))
    )
    return lookup_summary(
        intervals, daily_arrays_df, keys, keys, **array_cols
    ).withColumns({"_from": _count_days_before(F.col(start_col)), "_until": end_index})


def with_event_stats(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    event_id_col: str,
) -> DataFrame:
    """Aggregate the ``events`` that match each interval's keys and whose ``day`` falls within the interval.

    Adds the count ``events``, ``first_day`` and ``first_event`` (the lowest id on that day). A null ``end_col`` is
    open-ended. The count is a difference of cumulative sums, which avoids materialising a range join.
    """
    daily_df = (
        filter_by_keys(events, keys, intervals.select(*keys))
        .groupBy(*keys, "day")
        .agg(F.count("*").alias("events"), F.min(event_id_col).alias("lowest"))
        .withColumn(
            "running", F.sum("events").over(Window.partitionBy(*keys).orderBy("day"))
        )
    )
    start, stop = F.col("_from"), F.col("_until")
    return project(
        _with_day_index_range(
            intervals, daily_df, keys, start_col, end_col, "running", "lowest"
        ),
        *intervals.columns,
        events=null_to_zero(
            F.when(
                start < stop,
                F.get("_running", stop - 1)
                - null_to_zero(F.get("_running", start - 1)),
            )
        ),
        first_day=F.when(start < stop, F.get("_days", start)),
        first_event=F.when(start < stop, F.get("_lowest", start)),
    )


def with_event_days(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Range-join intervals to their key's ``events``, returning the matching event days as blocks in ``days``.

    Each key's event days are split into fixed-size blocks, with one output row per interval and block. Long intervals
    of a hot key therefore share most of their blocks, and can be aggregated by ``days`` before it is exploded.
    """
    start = F.col("_from")
    stop = F.col("_until")
    block_start = F.col("_block")
    block_starts = F.when(
        start < stop,
        F.sequence(start - start % _BLOCK_DAYS, stop - 1, F.lit(_BLOCK_DAYS)),
    )
    slice_start = F.greatest(start, block_start)
    slice_stop = F.least(stop, block_start + _BLOCK_DAYS)
    indexed_df = _with_day_index_range(
        intervals, events.select(*keys, "day").distinct(), keys, start_col, end_col
    )
    return project(
        indexed_df.withColumn("_block", F.explode(block_starts)),
        *intervals.columns,
        days=F.slice("_days", slice_start + 1, slice_stop - slice_start),
    )


def expand_weekly_rules(
    rules: DataFrame, columns: Sequence[str], start: date, end: date
) -> DataFrame:
    """Expand weekly recurrence rules to one row per distinct ``columns`` and ``day`` from ``start`` to ``end``.

    A rule applies on its ``weekday`` (Monday 1 to Sunday 7) from ``startdate`` to ``enddate``. A null end date is
    open-ended, and a rule with a null start date is ignored. Overlapping and duplicate rules are merged first, so
    only rules are shuffled, and the far more numerous days are already distinct and need no calendar table join.

    Spark estimates the result's size from the rules and would broadcast it regardless of its actual size. The result
    therefore has a sort-merge join hint, so each task holds only its own partition and can spill to disk.
    """
    if start > end:
        raise ValueError(f"The start {start} lies after the end {end}.")
    effective_start = F.greatest("startdate", date_literal(start))
    effective_end = F.least("enddate", date_literal(end))
    weekday = F.col("weekday") - 1
    merged_rules_df = merge_intervals(
        rules.filter("startdate IS NOT NULL AND weekday BETWEEN 1 AND 7"),
        [*columns, "weekday"],
        F.date_add(effective_start, F.pmod(weekday - F.weekday(effective_start), 7)),
        F.date_sub(effective_end, F.pmod(F.weekday(effective_end) - weekday, 7)),
        reach_days=7,
    )
    occurrences = F.sequence(
        F.unix_date("first_day"), F.unix_date("last_day"), F.lit(7)
    )
    days_df = merged_rules_df.select(
        *columns, F.explode(occurrences).alias("day")
    ).withColumn("day", F.date_from_unix_date("day"))
    return days_df.hint("merge")
