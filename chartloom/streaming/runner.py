"""Helpers for reading tables as streams and writing streams to tables.

Rows from the source system can arrive days or weeks late and none may be dropped, so no job sets a watermark. State
therefore grows with the number of keys in the result; it is kept off-heap in RocksDB.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartloom.session import set_defaults
from chartloom.sources.schemas import TABLE_BY_SOURCE, TABLES
from chartloom.sources.sinks import current_version, publish
from chartloom.sources.snapshot import Snapshot
from chartloom.sources.storage import glob, is_directory, get_directory_size

BACKLOG_BATCHES = 3

# Session config key for the maximum input bytes per micro-batch. A single larger file can exceed the limit.
BATCH_BYTES_CONF = "spark.chartloom.batchBytes"
_DEFAULT_BATCH_BYTES = 16 << 30

# By default Spark ignores a new file that was written over a week before the newest one.
_MAX_FILE_AGE = "36500d"

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _discover_partition_columns(spark: SparkSession, path: str) -> Iterator[str]:
    while partitions := glob(spark, f"{path}/*=*"):
        path = partitions[0]
        yield path.rpartition("/")[2].partition("=")[0].lower()


def read_file_stream(
    spark: SparkSession, input_dir: str, name: str, batches: int = BACKLOG_BATCHES
) -> DataFrame:
    """Stream the table or source ``name`` from Parquet files landing in ``input_dir`` or its subdirectories.

    Batch size is capped so that the existing files span at least ``batches`` micro-batches, given enough files.
    """
    table = TABLE_BY_SOURCE.get(name, name)
    schema = TABLES[table].schema
    max_batch_bytes = int(spark.conf.get(BATCH_BYTES_CONF, str(_DEFAULT_BATCH_BYTES)))
    stream = spark.readStream.load(
        input_dir,
        "parquet",
        schema,
        # Recursive lookup finds files in any layout, but disables partition discovery.
        recursiveFileLookup=set(schema.names).isdisjoint(
            _discover_partition_columns(spark, input_dir)
        ),
        maxBytesPerTrigger=min(
            get_directory_size(spark, input_dir) // batches + 1, max_batch_bytes
        ),
        maxFileAge=_MAX_FILE_AGE,
    )
    return stream if name == table else stream.filter(F.col("src") == name)


def _stage_stream_input(
    df: DataFrame, name: str, staging_dir: str, num_partitions: int
) -> str:
    """Return the path of a staged copy of ``df``, written on the first run. Later runs raise if the data changed."""
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    fingerprint = str(
        tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38)"))).first())
    )
    if not current_version(df.sparkSession, staging_dir):
        partitioned_df = df.withColumns(
            {"src": F.lit(name), "share": F.pmod(row_hash, num_partitions)}
        )
        return publish(
            df.sparkSession,
            staging_dir,
            partitioned_df.write.partitionBy("share").parquet,
            fingerprint,
        )
    if staged_path := current_version(df.sparkSession, staging_dir, fingerprint):
        return staged_path
    raise ValueError(
        f"{name} has changed since this stream began on a copy of it. Only a folder of Parquet files can be"
        " followed as it grows; store the table as one, and start the stream with a new output."
    )


def read_table_stream(
    snapshot: Snapshot,
    name: str,
    columns: str,
    output_dir: str,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Read a snapshot table or source as a stream, splitting the backlog into about ``batches`` micro-batches.

    A Parquet directory is streamed in place, regardless of file count or nesting, and the next run picks up newly
    added files. Any other table cannot be read incrementally. Its ``columns`` are staged once under
    ``<output_dir>/inbox``, and the stream fails to resume if they have changed since.
    """
    spark = snapshot.spark
    table = TABLE_BY_SOURCE.get(name, name)
    staging_dir = f"{output_dir}/inbox"
    input_dir = f"{snapshot.parquet_folder}/{table}.parquet"
    if current_version(spark, staging_dir) or not (
        snapshot.parquet_folder and is_directory(spark, input_dir)
    ):
        input_dir = _stage_stream_input(
            snapshot[name].select(*columns.split()), name, staging_dir, batches
        )
    elif get_directory_size(spark, input_dir):
        snapshot.stored(table)
    return read_file_stream(spark, input_dir, name, batches)


def build_update_writer(
    stream: DataFrame, output_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that passes each micro-batch's changed rows and batch ID to ``process_batch``.

    The query checkpoints its progress and state under ``output_dir`` and resumes from there. The number of state
    partitions is fixed by ``spark.sql.shuffle.partitions`` on the first run.
    """
    set_defaults(stream.sparkSession, _STATE_STORE_CONF)
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")
    return writer.outputMode("update").foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
