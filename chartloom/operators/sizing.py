"""Size checks that let an operator choose between its default plan and its plan for large or skewed input."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName

# Session config keys. Each defaults to Spark's advisory partition size divided by the divisor below,
# which gives 16 MiB of stored input and 131,072 rows.
SMALL_INPUT_BYTES = "spark.chartloom.smallInputBytes"
HOT_GROUP_ROWS = "spark.chartloom.hotGroupRows"
_DEFAULT_SETTING_DIVISORS = {SMALL_INPUT_BYTES: 4, HOT_GROUP_ROWS: 512}

# Expected number of sampled rows for a group that is exactly at the hot group threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 100

# Files split only at row group boundaries. Inputs above the maximum already have enough row groups;
# partitions below the minimum are not worth the task overhead.
_MAX_REPARTITION_BYTES = 256 * 1024 * 1024
_MIN_PARTITION_BYTES = 64 * 1024


def _get_size_setting(df: DataFrame, conf_key: str) -> int:
    """Parse a Spark size config, such as ``64MB`` or ``-1``, into bytes."""
    number, unit = re.match(
        r"\s*(-?[0-9]+)([kmgtp]?)", df.sparkSession.conf.get(conf_key).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _get_threshold_setting(df: DataFrame, conf_key: str) -> int:
    default = (
        _get_size_setting(df, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        // _DEFAULT_SETTING_DIVISORS[conf_key]
    )
    return int(df.sparkSession.conf.get(conf_key, str(max(default, 1))))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of all inputs of ``df`` from metadata alone. Unknown sizes count as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of ``df`` is small enough for a single task."""
    return estimate_input_bytes(df) <= _get_threshold_setting(df, SMALL_INPUT_BYTES)


def may_have_hot_group(df: DataFrame) -> bool:
    """Return whether the input of ``df`` could contain a group too large for one task, assuming two bytes per row."""
    return estimate_input_bytes(df) > 2 * _get_threshold_setting(df, HOT_GROUP_ROWS)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return _get_size_setting(df, "spark.sql.autoBroadcastJoinThreshold")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input of ``df`` is within the session's broadcast threshold."""
    return estimate_input_bytes(df) <= get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the total input of ``df`` is within the broadcast threshold; otherwise let Spark choose.

    Spark estimates a join's size as the product of its sides, so without the hint it would shuffle a large
    table to join it with two already joined lookup tables. Use only for transformations that do not fan out rows.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def repartition_for_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a moderately sized input that has too few files to use all cores, before expensive per-row work.

    Large inputs are never repartitioned. Passing a ``unique_key`` avoids the sort that round-robin partitioning needs.
    """
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_PARTITION_BYTES,
    )
    if input_bytes > _MAX_REPARTITION_BYTES or num_partitions <= 2 * len(
        df.inputFiles()
    ):
        return df
    return df.repartition(num_partitions, *unique_key)


def find_hot_groups(df: DataFrame, keys: Sequence[ColumnOrName]) -> list[int]:
    """Return the ``xxhash64`` of the keys of each group that is too large for one task, estimated from a sample.

    The result is capped at the shuffle partition count, since any remaining group is no larger than an
    average partition. Sampling only affects where rows are processed, never which rows.
    """
    threshold = _get_threshold_setting(df, HOT_GROUP_ROWS)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    group_counts = (
        df.select(F.xxhash64(*keys).alias("group"))
        .sample(fraction, seed=0)
        .groupBy("group")
        .count()
    )
    hot_groups = (
        group_counts.filter(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(get_shuffle_partitions(df))
    )
    return [row.group for row in hot_groups.collect()]
