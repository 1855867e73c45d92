"""Flat token files: contiguous fixed-width token ids, with a separator after each document and no index."""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from os.path import abspath
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import project
from chartloom.llm.runtime import Columns, map_partitions
from chartloom.llm.tokenization import BroadcastEncoder
from chartloom.operators.sizing import (
    get_shuffle_partitions,
    repartition_for_parallelism,
)
from chartloom.sources.storage import stage

# Token id of <|endoftext|> in the default vocabulary.
END_OF_DOCUMENT = 50256

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def to_arrow_uri(path: str) -> str:
    """Convert an unescaped Spark path to the percent-encoded URI that PyArrow expects."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?s)(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(.*)", path
    ).groups("")
    if not scheme:
        scheme, fs_path = "file", abspath(fs_path)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(fs_path)}"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str | None = None,
    separator: int = END_OF_DOCUMENT,
    dtype: str = "<u2",
) -> DataFrame:
    """Tokenise documents into one file per partition and return each one's ``doc_id``, ``path`` and ``ordinal``.

    Each task attempt writes its own file, so only the files listed in the result are valid output. Special token
    strings are encoded as ordinary text, and null text is treated as empty. Rows with null or duplicate ids are
    written like any other, extra columns are ignored, and empty input produces no files.
    """
    encoder = BroadcastEncoder(docs.sparkSession, vocabulary, special_as_text=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, fs_path = FileSystem.from_uri(to_arrow_uri(folder))
        filename = f"tokens-{uuid.uuid4().hex}.bin"
        num_written = 0
        with ExitStack() as stack:
            for batch in batches:
                if not num_written:
                    fs.create_dir(fs_path)
                    file = stack.enter_context(
                        fs.open_output_stream(f"{fs_path}/{filename}")
                    )
                ids, _ = encoder.encode(batch["text"], separator)
                if ids.max() > np.iinfo(dtype).max or np.count_nonzero(
                    ids == separator
                ) > len(batch):
                    raise ValueError(
                        f"The ids must fit {dtype}, and no text may encode to the separator {separator}."
                    )
                file.write(ids.astype(dtype))
                ordinal, num_written = np.arange(
                    num_written, num_written + len(batch)
                ), num_written + len(batch)
                yield {
                    "doc_id": batch["doc_id"],
                    "path": [f"{folder}/{filename}"] * len(batch),
                    "ordinal": ordinal,
                }

    texts = repartition_for_parallelism(docs.select("doc_id", "text"), "doc_id")
    return stage(
        map_partitions(
            texts,
            write_partition,
            "doc_id long, path string, ordinal long",
            chunk_bytes=2 << 20,
        )
    )


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` of every non-empty file under ``folder`` whose name matches ``pattern``."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files.select("path")


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = FileSystem.from_uri(to_arrow_uri(path))
    return fs.open_input_file(fs_path)


def _blocks(files: DataFrame, width: int, block_tokens: int) -> DataFrame:
    """Return each block's ``path``, ``first`` token offset and ``file_tokens``, repartitioned for parallel reads."""

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open(path) as file:
                num_tokens, remainder = divmod(file.size(), width)
            if remainder:
                raise ValueError(
                    f"{path} does not hold a whole number of {width}-byte ids."
                )
            starts = np.arange(0, num_tokens, block_tokens)
            yield {
                "path": [path] * len(starts),
                "first": starts,
                "file_tokens": np.full(len(starts), num_tokens),
            }

    num_partitions = get_shuffle_partitions(files)
    paths = files.select("path").dropna().distinct().repartition(num_partitions, "path")
    blocks = map_partitions(
        paths, split_files, "path string, first long, file_tokens long"
    )
    return blocks.repartition(num_partitions, "path", "first")


def count_tokens(
    files: DataFrame,
    separator: int = END_OF_DOCUMENT,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count the tokens of each document in the files listed in ``path``, reading file blocks in parallel.

    Returns one row per document: its ``path``, zero-based ``ordinal`` in the file, ``first_token`` offset and
    ``n_tokens`` excluding the separator. Consecutive separators delimit an empty document. Tokens after a file's
    last separator form a document with ``terminated`` set to false. A document may span any number of blocks.
    Empty files and empty input yield no rows. Null paths, duplicate paths and extra columns are ignored.
    """
    width = np.dtype(dtype).itemsize

    def find_document_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            start = block["first"]
            total = block["file_tokens"]
            with _open(block["path"]) as file:
                ids = np.frombuffer(
                    file.read_at(
                        min(block_tokens, total - start) * width, start * width
                    ),
                    dtype,
                )
            ends = np.flatnonzero(ids == separator) + start
            if start + len(ids) == total and ids[-1] != separator:
                ends = np.append(ends, total)
            if len(ends):
                yield {name: [value] for name, value in {**block, "ends": ends}.items()}

    schema = "path string, first long, file_tokens long, ends array<long>"
    doc_ends = stage(
        map_partitions(_blocks(files, width, block_tokens), find_document_ends, schema)
    )

    # Run the prefix scan on one narrow row per block to get the preceding document count and last end offset.
    prior_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = project(
        doc_ends,
        "path first",
        documents=F.size("ends"),
        last_end=F.element_at("ends", -1),
    )
    block_offsets = project(
        block_stats,
        "path first",
        documents_before=F.coalesce(F.sum("documents").over(prior_blocks), F.lit(0)),
        end_before=F.coalesce(F.max("last_end").over(prior_blocks), F.lit(-1)),
    )
    previous = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    ).alias("previous")
    return project(
        doc_ends.join(block_offsets, ["path", "first"]).select(
            "path",
            "file_tokens",
            "documents_before",
            F.posexplode(F.arrays_zip(previous, "ends")).alias("place", "at"),
        ),
        "path",
        ordinal=F.col("documents_before") + F.col("place"),
        first_token=F.col("at.previous") + 1,
        n_tokens=F.col("at.ends") - F.col("at.previous") - 1,
        terminated=F.col("at.ends") < F.col("file_tokens"),
    )
