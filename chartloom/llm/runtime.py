"""Helpers for running NumPy code over a DataFrame's Arrow batches with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.llm.arrays import changes, sizes_to_offsets
from chartloom.session import SKEW_SETTINGS, set_defaults, temporary_defaults
from chartloom.sources.storage import ScratchSpace, new_scratch_path, write_bytes

Columns = Mapping[str, np.ndarray | pa.Array | list]

_SPARK_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Small enough that a chunk of text and the arrays derived from it fit in a CPU core's cache.
CHUNK_BYTES = 1 << 18

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Apply the settings that the operators rely on, and make this package importable on the executors."""
    set_defaults(spark, _SPARK_SETTINGS)
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it was already shipped as an archive via --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch tables for a multi-step computation, deleting shuffle files once each step is materialized."""
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS), ScratchSpace(
        spark
    ) as scratch:
        yield scratch


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.zeros(len(batch), np.int64)
        if "text" in batch.column_names:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        chunk_starts = np.flatnonzero(
            changes(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*chunk_starts, len(batch)])
        )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Call ``func`` once per partition, passing its rows in chunks of about ``chunk_bytes`` of ``text``.

    Texts are never split, so task memory is bounded by a multiple of the chunk size or of the longest text.
    """
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_rechunk_batches(batches, chunk_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to each chunk independently."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema, chunk_bytes)
