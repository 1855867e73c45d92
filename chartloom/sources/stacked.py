"""Filter stacked tables to the sources that a job reads.

A stacked table's files are not partitioned by source, so reading a single source requires a full table scan.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.concurrency import run_concurrently
from chartloom.operators.sizing import estimate_input_bytes, is_small
from chartloom.session import temporary_defaults
from chartloom.sources.schemas import TABLE_BY_SOURCE, TABLES
from chartloom.sources.snapshot import Snapshot
from chartloom.sources.storage import new_scratch_path

# Allow one concurrent file writer per source so that tasks can skip sorting by the partition column.
_UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(TABLE_BY_SOURCE))
}


def filter_to_sources(
    snapshots: Sequence[Snapshot], sources: Collection[str]
) -> list[Snapshot]:
    """Return the snapshots with each stacked table that contains any of ``sources`` filtered to those sources.

    A large table with several requested sources is scanned once and staged, partitioned by source, so later reads
    benefit from partition pruning.
    """
    spark = snapshots[0].spark
    with temporary_defaults(spark, _UNSORTED_WRITE_SETTINGS):
        return run_concurrently(
            spark,
            [partial(_filter_snapshot, snapshot, sources) for snapshot in snapshots],
        )


def _filter_snapshot(snapshot: Snapshot, sources: Collection[str]) -> Snapshot:
    overrides = {}
    for table, spec in TABLES.items():
        if requested := [source for source in spec.sources if source in sources]:
            df = snapshot[table].filter(F.col("src").isin(requested))
            if snapshot.replaced.intersection(requested) or estimate_input_bytes(
                snapshot[requested[0]]
            ) < estimate_input_bytes(df):
                # The snapshot already splits this table by source (as a Store does), so keep its per-source reads.
                overrides |= {table: df} | {
                    source: snapshot[source] for source in requested
                }
            else:
                overrides[table] = (
                    df if len(requested) == 1 or is_small(df) else _stage_by_source(df)
                )
    return snapshot.narrowed(**overrides)


def _stage_by_source(df: DataFrame) -> DataFrame:
    df.write.partitionBy("src").parquet(path := new_scratch_path(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
