"""Quality selection by importance resampling (Xie et al., "Data selection for language models", 2023).

One bag-of-n-grams model over hashed unigrams and bigrams is fitted to the target text and another to the raw corpus.
A document's importance weight is the ratio of the two likelihoods. Taking the k largest Gumbel-perturbed log weights
samples without replacement in proportion to those weights.

A few offensive words affect a text's weight less than its language or topic does. Examples of unwanted text are
therefore used to fit a third, finer-grained model of the words and stems that occur in them but almost never in the
target. A text with enough of these *indicator* words is flagged, which does not affect sampling.

By default, each group of exact or near duplicates counts once in every model. Otherwise a good text would lose weight
by being heavily duplicated, and harmless rare words in a heavily duplicated unwanted text would become indicators.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.arrays import (
    GOLDEN_RATIO,
    flatten_bytes,
    hash_slices,
    mix,
    find_segment_indices,
    segment_sums,
)
from chartloom.llm.documents import (
    deduplicate_by_id,
    read_corpus,
    semi_join_many_ids,
    anti_join_ids,
)
from chartloom.llm.minhash import MinHash
from chartloom.llm.runtime import Columns, map_chunks, map_partitions, workspace
from chartloom.llm.words import find_word_spans, compute_shingle_sets
from chartloom.sources.storage import stage

# A token is a run of letters and digits, or a run of punctuation.
_TOKEN_BYTE_CLASSES = bytes(
    0 if bytes([byte]).isspace() else 1 if byte > 127 or bytes([byte]).isalnum() else 2
    for byte in range(256)
)

# Additive smoothing for a bucket's target count and its expected count under the raw model, so rare buckets count little.
_PRIOR_COUNT = 10

# By default, log weights of longer documents are normalized to this many tokens so that length alone does not dominate.
DEFAULT_WEIGHTED_TOKENS = 128

# A small target set gives a poor estimate of the lowest good weight, so n targets lower the threshold by _SLACK / n.
_SLACK = 256

# A word is an indicator if it occurs in at least this many unwanted texts and is this many times rarer in the target.
_INDICATOR_MIN_TEXTS = 4
_INDICATOR_MIN_ODDS = 30
_WORD_HASH_BITS = 20

# Approximate a word's stem by its leading bytes, so that rare inflections and compounds share counts.
_STEM_BYTES = 5

# A text is unwanted if its indicator words are jointly this many times more likely in unwanted than in target text.
_UNWANTED_ODDS_THRESHOLD = 1000

# A text with n times this many tokens is n times as likely to contain an indicator word by chance.
_TYPICAL_TOKEN_COUNT = 512

_MAX_KEYS_TO_SORT = 10_000


class _TokenBatch:
    """A tokenized batch of texts, with per-text token ``offsets`` and ``counts``."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_bytes(texts)
        self._data = data.lower()
        self._starts, self._ends, self.offsets = find_word_spans(
            data, offsets, _TOKEN_BYTE_CLASSES
        )
        self._hashes = hash_slices(self._data, self._starts, self._ends)
        self.counts = np.diff(self.offsets)

    def ngram_buckets(self, buckets: int) -> np.ndarray:
        """Return each token's unigram and bigram hash buckets, as two rows."""
        previous_hashes = np.concatenate((np.zeros(1, np.uint64), self._hashes))
        previous_hashes[self.offsets] = 0
        bigrams = mix(previous_hashes[:-1] * GOLDEN_RATIO + self._hashes)
        buckets_per_order = buckets // 2
        features = (
            (np.stack((self._hashes, bigrams)) >> 32) * buckets_per_order >> 32
        ).view(np.int64)
        features[1] += buckets_per_order
        return features

    def word_buckets(self) -> np.ndarray:
        """Return each token's whole-word and stem hash buckets, as two rows."""
        stems = mix(
            hash_slices(
                self._data,
                self._starts,
                np.minimum(self._ends, self._starts + _STEM_BYTES),
            )
        )
        return (np.stack((self._hashes, stems)) >> (64 - _WORD_HASH_BITS)).view(
            np.int64
        )

    def tally(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, bucket and occurrence count of each distinct (text, bucket) pair."""
        text_idx = np.repeat(np.arange(len(self.counts)), self.counts)
        pairs, pair_counts = np.unique(text_idx << 32 | buckets, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, pair_counts

    def log_weights(
        self, log_ratio_sums: np.ndarray, weighed_tokens: int | None
    ) -> pa.Array:
        """Convert each text's summed n-gram log ratios to a length-normalized log weight, or null if it has no tokens."""
        return pa.array(
            log_ratio_sums / np.maximum(self.counts / (weighed_tokens or np.inf), 1),
            mask=self.counts == 0,
        )


def _histogram(
    docs: DataFrame, num_buckets: int, bucket_fn: Callable[[_TokenBatch], np.ndarray]
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each bucket across the tokenized ``text`` column."""

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in chunks:
            np.add.at(counts, bucket_fn(_TokenBatch(chunk["text"])), 1)
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_partitions(
        docs.select("text"), count_partition, "bucket int, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams of the ``text`` column per hash bucket."""
    return _histogram(
        docs, buckets, lambda tokens: tokens.ngram_buckets(buckets).ravel()
    )


def _count_document_frequencies(docs: DataFrame) -> np.ndarray:
    return _histogram(
        docs,
        1 << _WORD_HASH_BITS,
        lambda tokens: tokens.tally(tokens.word_buckets())[1],
    )


def log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, prior: float = _PRIOR_COUNT
) -> np.ndarray:
    """Return each bucket's smoothed log ratio of target model probability to raw model probability."""
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + prior) / (expected_counts + prior))


def _drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the documents with the lowest id in all of their MinHash bands, roughly one per group of duplicates."""
    family = MinHash(bands=16, rows=4)

    def compute_band_keys(chunk: pa.RecordBatch) -> Columns:
        signatures = family.signatures(
            *compute_shingle_sets(chunk["text"], family.width)
        )
        return {
            "doc_id": np.repeat(chunk["doc_id"].to_numpy(), family.bands),
            "key": family.band_keys(signatures),
        }

    min_ids = (
        map_chunks(docs, compute_band_keys, "doc_id long, key long")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    representatives = (
        min_ids.groupBy("doc_id").count().filter(F.col("count") == family.bands)
    )
    return anti_join_ids(
        docs, docs.select("doc_id").join(representatives, "doc_id", "left_anti")
    )


def indicator_log_ratios(target: DataFrame, unwanted: DataFrame) -> np.ndarray:
    """Return each word bucket's log ratio of target to unwanted document frequency, or 0 if it is not an indicator."""
    unwanted_counts = _count_document_frequencies(unwanted)
    ratios = log_ratios(_count_document_frequencies(target), unwanted_counts, prior=0.5)
    return np.where(
        (unwanted_counts >= _INDICATOR_MIN_TEXTS)
        & (ratios <= -np.log(_INDICATOR_MIN_ODDS)),
        ratios,
        0.0,
    )


def _is_unwanted(tokens: _TokenBatch, ratios: np.ndarray) -> np.ndarray:
    """Flag the texts whose distinct indicator words, each discounted for text length, reach the odds threshold."""
    buckets = tokens.word_buckets()
    min_ratios = ratios[buckets].min(axis=0)
    hits = np.flatnonzero(min_ratios)
    hits = hits[
        np.unique(
            find_segment_indices(tokens.offsets, hits) << _WORD_HASH_BITS
            | buckets[0, hits],
            return_index=True,
        )[1]
    ]
    text_idx = find_segment_indices(tokens.offsets, hits)
    length_discount = np.log(
        np.maximum(tokens.counts[text_idx] / _TYPICAL_TOKEN_COUNT, 1)
    )
    log_odds = np.bincount(
        text_idx, np.minimum(min_ratios[hits] + length_discount, 0), len(tokens.counts)
    )
    return log_odds <= -np.log(_UNWANTED_ODDS_THRESHOLD)


def compute_importance_weights(
    docs: DataFrame,
    ngram_ratios: np.ndarray,
    word_ratios: np.ndarray,
    weighed_tokens: int | None = DEFAULT_WEIGHTED_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``log_weight`` (null if it has no tokens) and ``unwanted`` flag."""
    ngram_ratios_bc, word_ratios_bc = map(
        docs.sparkSession.sparkContext.broadcast, (ngram_ratios, word_ratios)
    )

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens = _TokenBatch(chunk["text"])
        log_ratio_sums = segment_sums(
            ngram_ratios_bc.value[tokens.ngram_buckets(len(ngram_ratios_bc.value))].sum(
                axis=0
            ),
            tokens.offsets,
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": tokens.counts,
            "log_weight": tokens.log_weights(log_ratio_sums, weighed_tokens),
            "unwanted": _is_unwanted(tokens, word_ratios_bc.value),
        }

    schema = "doc_id long, n_tokens long, log_weight double, unwanted boolean"
    return map_chunks(docs.select("doc_id", "text"), score_chunk, schema)


def compute_leave_one_out_weights(
    target: DataFrame,
    target_counts: np.ndarray,
    raw_counts: np.ndarray,
    weighed_tokens: int | None = DEFAULT_WEIGHTED_TOKENS,
) -> DataFrame:
    """Return each target document's ``doc_id`` and ``log_weight`` with its own n-grams held out of the target model."""
    models_bc = target.sparkSession.sparkContext.broadcast(
        (target_counts, raw_counts / max(raw_counts.sum(), 1))
    )
    total_ngrams = target_counts.sum()

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens, (target_histogram, raw_probs) = (
            _TokenBatch(chunk["text"]),
            models_bc.value,
        )
        text_idx, bucket, doc_counts = tokens.tally(
            tokens.ngram_buckets(len(target_histogram))
        )
        expected_counts = raw_probs[bucket] * (
            total_ngrams - 2 * tokens.counts[text_idx]
        )
        ratios = np.log(
            (target_histogram[bucket] - doc_counts + _PRIOR_COUNT)
            / (expected_counts + _PRIOR_COUNT)
        )
        log_ratio_sums = np.bincount(text_idx, doc_counts * ratios, len(chunk))
        return {
            "doc_id": chunk["doc_id"],
            "log_weight": tokens.log_weights(log_ratio_sums, weighed_tokens),
        }

    return map_chunks(
        target.select("doc_id", "text"), score_chunk, "doc_id long, log_weight double"
    )


def _kth_largest(keys: DataFrame, k: int, count: int) -> float:
    """Return the exact k-th largest of ``count`` ``key`` values, narrowing by approximate quantiles before sorting."""
    while count > _MAX_KEYS_TO_SORT:
        quantile = 1 - k / count
        low, high = keys.approxQuantile(
            "key", [max(quantile - 0.002, 0.0), min(quantile + 0.002, 1.0)], 0.001
        )
        if low == high:
            return low
        in_range = F.col("key").between(low, high)
        num_above, count = keys.agg(
            F.count_if(F.col("key") > high), F.count_if(in_range)
        ).first()
        keys, k = keys.filter(in_range), k - num_above
    return keys.orderBy(F.desc("key")).limit(k).agg(F.min("key")).first()[0]


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a ``key`` column of ``log_weight`` plus Gumbel noise, and mark the top k rows as ``selected``.

    The noise is a hash of ``doc_id`` and ``seed``, so it is deterministic across task retries. Rows with a null weight
    are never selected. All rows tied with the k-th, such as those with the same id and weight, are selected.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    keyed = weighted.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    keys = keyed.select("key").filter("key IS NOT NULL")
    count = keys.count()
    threshold = (
        _kth_largest(keys, min(k, count), count) if min(k, count) > 0 else float("inf")
    )
    return keyed.withColumn(
        "selected", F.coalesce(F.col("key") >= threshold, F.lit(False))
    )


def _estimate_sample_size(weighted: DataFrame, leave_one_out_weights: DataFrame) -> int:
    """Count the documents whose weight is at least the lowest leave-one-out target weights, minus a margin.

    The margin is the interquartile range of the target weights, widened for small target sets.
    """
    quantiles = F.percentile_approx("log_weight", [0.002, 0.25, 0.75], 10_000)
    margin = (
        quantiles[2] - quantiles[1] + F.try_divide(F.lit(_SLACK), F.count("log_weight"))
    )
    threshold = leave_one_out_weights.agg(
        F.coalesce(quantiles[0] - margin, F.lit(float("-inf")))
    ).first()[0]
    return weighted.filter(F.col("log_weight") >= threshold).count()


def importance_resample(
    raw: DataFrame,
    target: DataFrame,
    k: int | None = None,
    buckets: int = 1 << 16,
    seed: int = 0,
    unwanted: DataFrame | None = None,
    share: float | None = None,
    weighed_tokens: int | None = DEFAULT_WEIGHTED_TOKENS,
    copies_once: bool = True,
) -> DataFrame:
    """Sample ``k`` of the ``raw`` documents, or a ``share`` of the non-blank ones, to match the ``target`` distribution.

    Returns every raw document with ``doc_id``, ``n_tokens``, ``log_weight``, ``unwanted``, ``key`` and ``selected``.
    If neither ``k`` nor ``share`` is given, this acts as a filter: the sample size is the number of documents whose
    weight is comparable to held-out target text. The ``unwanted`` flag is learned from the ``unwanted`` examples, and
    filtering on it is left to the caller.

    With ``weighed_tokens=None`` the weight is the plain likelihood ratio, without length normalization.
    ``copies_once`` excludes documents that share a MinHash band with a lower id from fitting, but not from the result.

    Null and blank texts have a null weight and are never selected; long texts are not truncated. Without target text,
    all weights are equal and the filter keeps every non-blank document. Identical texts get the same weight but are
    sampled separately. Null and duplicate ids are handled as in ``deduplicate_by_id``; other columns are ignored. If
    ``raw`` is empty, the result is empty.
    """
    if share is not None and (k is not None or not 0 <= share <= 1):
        raise ValueError("Give either k or a share from 0 to 1.")
    raw = deduplicate_by_id(raw)
    word_ratios = np.zeros(1 << _WORD_HASH_BITS)

    def prepare_for_fit(docs: DataFrame) -> DataFrame:
        return _drop_near_duplicates(docs) if copies_once else docs

    with workspace(raw.sparkSession) as scratch:
        target = prepare_for_fit(scratch.stage(deduplicate_by_id(target)))
        counts = count_ngrams(target, buckets), count_ngrams(
            prepare_for_fit(raw), buckets
        )
        if unwanted is not None:
            word_ratios = indicator_log_ratios(
                target, prepare_for_fit(scratch.stage(deduplicate_by_id(unwanted)))
            )
        weighted = stage(
            compute_importance_weights(
                raw, log_ratios(*counts), word_ratios, weighed_tokens
            )
        )
        if share is not None:
            k = round(share * weighted.filter("log_weight IS NOT NULL").count())
        elif k is None:
            k = _estimate_sample_size(
                weighted, compute_leave_one_out_weights(target, *counts, weighed_tokens)
            )
    return gumbel_top_k(weighted, k, seed)


def _read_labeled_docs(spark: SparkSession, folder: str, condition: str) -> DataFrame:
    labels = read_corpus(spark, folder, "labels").filter(condition)
    return semi_join_many_ids(
        read_corpus(spark, folder).select("doc_id", "text"), labels
    )


def exemplary_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus documents that are labeled as high quality and not labeled as toxic."""
    return _read_labeled_docs(spark, folder, "quality = 1 AND NOT toxic <=> 1")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus documents that are labeled as toxic."""
    return _read_labeled_docs(spark, folder, "toxic = 1")


def select_by_labels(docs: DataFrame, folder: str) -> DataFrame:
    """Run ``importance_resample`` as a filter, with a corpus's high-quality documents as target and toxic as unwanted."""
    spark = docs.sparkSession
    return importance_resample(
        docs,
        exemplary_documents(spark, folder),
        unwanted=toxic_documents(spark, folder),
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document in a corpus against its labeled examples, and select those resembling the high-quality ones."""
    return select_by_labels(read_corpus(spark, folder), folder)
