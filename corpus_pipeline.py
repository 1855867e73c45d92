"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the previous stage's output and the corpus directory. All but the last return the
columns of ``documents`` and drop any others. Rows with a null ``doc_id`` are dropped, duplicate IDs are resolved by
keeping the maximum row, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.decontamination import decontaminate
from chartloom.llm.documents import deduplicate_by_id, read_corpus
from chartloom.llm.jaccard import similarity_components
from chartloom.llm.packing import tokenize_and_chunk, pack
from chartloom.llm.quality import select_by_labels
from chartloom.llm.repeats import remove_repeats
from chartloom.sources.storage import RollingCheckpoint

_METADATA_COLUMNS = ("lang", "source", "n_chars")


def _filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, *_METADATA_COLUMNS).join(
        doc_ids, "doc_id", "left_semi"
    )


def _clean_up_trimmed_docs(docs: DataFrame, removed_count_col: str) -> DataFrame:
    """Drop trimmed documents that have only whitespace left, and recompute ``n_chars`` for the other trimmed ones."""
    was_trimmed = F.col(removed_count_col) > 0
    n_chars = F.when(was_trimmed, F.length("text")).otherwise(F.col("n_chars"))
    remaining_docs = docs.filter(~was_trimmed | F.col("text").rlike(r"\S"))
    return remaining_docs.withColumn("n_chars", n_chars).select(
        "doc_id", "text", *_METADATA_COLUMNS
    )


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as high quality and non-toxic. Null and blank texts are dropped."""
    return _filter_by_doc_ids(
        docs, select_by_labels(docs, sf_dir).filter("selected AND NOT unwanted")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words are never clustered and are kept."""
    return _filter_by_doc_ids(
        docs, similarity_components(docs).filter("doc_id = component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of 200 bytes or more that occurs more than once. Null and shorter texts are unchanged.

    Removed spans are expanded to character boundaries, and documents left with only whitespace are dropped.
    """
    trimmed = (
        remove_repeats(docs, whole_characters=True)
        .select("doc_id", "n_removed", "kept")
        .filter("n_removed > 0")
    )
    merged = (
        deduplicate_by_id(docs, *_METADATA_COLUMNS)
        .join(trimmed, "doc_id", "left")
        .fillna({"n_removed": 0})
    )
    return _clean_up_trimmed_docs(
        merged.withColumn("text", F.coalesce(F.col("kept").cast("string"), "text")),
        "n_removed",
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them. Null texts are kept."""
    cleaned = decontaminate(
        docs, read_corpus(spark, sf_dir, "benchmark"), *_METADATA_COLUMNS
    )
    return _clean_up_trimmed_docs(cleaned.filter("NOT rejected"), "n_hit")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a sequence. Null texts are treated as empty."""
    return pack(tokenize_and_chunk(docs))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory, checkpointing each result to Parquet."""
    docs = read_corpus(spark, sf_dir)
    checkpoint = RollingCheckpoint()
    for _, stage_fn in STAGES:
        docs = checkpoint.advance(stage_fn(spark, docs, sf_dir))
    return docs
