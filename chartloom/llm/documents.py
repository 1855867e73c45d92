"""Read a corpus, and deduplicate or filter its documents by their integer ``doc_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.key_sets import KeySet
from chartloom.operators.sizing import repartition_for_parallelism


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus folder: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def deduplicate_by_id(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per id, with ``doc_id``, ``text`` and ``extra_cols``.

    Rows with a null id are dropped because no result could refer to them. For duplicate ids, the greatest row is
    kept, comparing by text first. Only the ids are shuffled unless there are duplicates.
    """
    df = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    ).filter("doc_id IS NOT NULL")
    if df.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return repartition_for_parallelism(df, "doc_id")
    return (
        df.groupBy("doc_id")
        .agg(F.max(F.struct("text", *extra_cols)).alias("row"))
        .select("doc_id", "row.*")
    )


def _build_id_set(ids: DataFrame) -> KeySet:
    return KeySet(ids.select(F.col("doc_id").cast("long")), stored=True)


def _exact_join(docs: DataFrame, id_set: KeySet, how: str) -> DataFrame:
    return docs.join(id_set.keys.toDF("doc_id"), "doc_id", how)


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``. A Bloom filter drops most others before the join."""
    id_set = _build_id_set(ids)
    return _exact_join(id_set.divide(docs, ["doc_id"])[0], id_set, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_ids`` excludes. Only Bloom filter matches go through the join."""
    id_set = _build_id_set(ids)
    candidates, non_matches = id_set.divide(docs, ["doc_id"])
    return non_matches.unionByName(_exact_join(candidates, id_set, "left_anti"))


def semi_join_many_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Like ``semi_join_ids``, but shuffle few rows by using a second Bloom filter to find the false positives."""
    id_set = _build_id_set(ids)
    candidates, _ = id_set.divide(docs.filter("doc_id IS NOT NULL"), ["doc_id"])
    return anti_join_ids(
        candidates, _exact_join(candidates.select("doc_id"), id_set, "left_anti")
    )
