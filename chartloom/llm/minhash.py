"""MinHash signatures of word shingles, and near-duplicate detection with LSH banding (Broder, 1997)."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, alias_columns, project
from chartloom.llm import arrays
from chartloom.llm.documents import deduplicate_by_id, semi_join_ids
from chartloom.llm.jaccard import build_adaptive_prefixes
from chartloom.llm.linking import (
    get_shingle_sets,
    with_components,
    with_representatives,
)
from chartloom.llm.runtime import Columns, map_chunks, workspace
from chartloom.llm.words import compute_set_digests, compute_shingle_sets
from chartloom.operators.joins import (
    lookup,
    lookup_required,
    filter_by_keys,
    mask_partitioning,
)
from chartloom.sources.storage import ScratchSpace, stage

# A band key shared by more than this many documents is treated as a hot ("crowded") key.
CROWDED_BAND = 32

_SHINGLES_AT_ONCE = 1 << 15
_HEX_DIGITS = 8


@dataclass(frozen=True)
class MinHash:
    """A family of ``bands * rows`` multiply-shift hash functions over shingles of ``width`` words.

    Two sets with Jaccard similarity s collide in at least one band with probability 1 - (1 - s ** rows) ** bands,
    which is 99.85% at s = 0.75 with the defaults.
    """

    bands: int = 24
    rows: int = 5
    width: int = 5
    seed: int = 0

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of 32-bit MinHash values per shingle set. An empty set gets the maximum in every position."""
        num_hashes = self.bands * self.rows
        coeffs = arrays.mix(
            (np.arange(1, 2 * num_hashes + 1, dtype=np.uint64) + (self.seed << 32))
            * arrays.GOLDEN_RATIO
        )
        min_hashes = np.full(
            (num_hashes, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64
        )
        set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for start, end in pairwise(
            [*range(0, len(hashes), _SHINGLES_AT_ONCE), len(hashes)]
        ):
            block = hashes[start:end].view(np.uint64)
            set_starts = np.flatnonzero(arrays.changes(set_ids[start:end]))
            permuted = np.empty_like(block)
            block_mins = np.empty((num_hashes, len(set_starts)), np.uint64)
            for index, (multiplier, addend) in enumerate(
                zip(coeffs[:num_hashes] | 1, coeffs[num_hashes:], strict=True)
            ):
                np.add(
                    np.multiply(block, multiplier, out=permuted), addend, out=permuted
                )
                np.minimum.reduceat(permuted, set_starts, out=block_mins[index])
            block_set_ids = set_ids[start + set_starts]
            min_hashes[:, block_set_ids] = np.minimum(
                min_hashes[:, block_set_ids], block_mins
            )
        return (min_hashes.T >> 32).astype(">u4", order="C")

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a 64-bit key."""
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), len(signatures))
        for values in signatures.reshape(-1, self.rows).T:
            keys = arrays.mix(keys * arrays.GOLDEN_RATIO + values)
        return keys.view(np.int64)


def fingerprint(
    df: DataFrame, *text_cols: str, family: MinHash = MinHash()
) -> DataFrame:
    """Replace each column in ``text_cols`` with its hex-encoded MinHash signature.

    Identical texts get the same fingerprint, as do all texts without words, including nulls. Texts are never
    truncated, other columns pass through, and empty input gives empty output.
    """
    schema = df.withColumns(
        {name: F.col(name).cast("binary") for name in text_cols}
    ).schema.toNullable()

    def compute_signatures(chunk: pa.RecordBatch) -> Columns:
        columns = dict(zip(chunk.column_names, chunk.columns, strict=True))
        for name in text_cols:
            signatures = family.signatures(
                *compute_shingle_sets(chunk[name], family.width)
            )
            columns[name] = arrays.binary_array(
                signatures.tobytes(), np.arange(len(chunk) + 1) * signatures[0].nbytes
            )
        return columns

    return map_chunks(df, compute_signatures, schema).withColumns(
        {name: F.lower(F.hex(name)) for name in text_cols}
    )


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate Jaccard similarity as the fraction of MinHash values that match between two fingerprints."""
    hash_values = [
        F.regexp_extract_all(column, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
        for column in (left, right)
    ]
    matches = F.array_remove(F.zip_with(*hash_values, lambda a, b: a == b), False)
    return F.size(matches) * _HEX_DIGITS / F.length(left)


def _build_band_entries(representatives: DataFrame, num_bands: int) -> DataFrame:
    """Return the documents that share a band with another, with shared bands in ``keys`` and hot ones in ``crowded``."""
    postings = project(
        representatives, "doc_id", size="n_shingles", key=F.explode("bands")
    )
    shared_keys = postings.groupBy("key").count().filter("count > 1")
    aggregations = alias_columns(
        keys=F.collect_list("key"),
        crowded=F.collect_list(F.when(F.col("count") > CROWDED_BAND, F.col("key"))),
        longest=F.max("count"),
        centrality=F.sum(F.log("count")) / num_bands,
    )
    shared_postings = lookup_required(
        postings, shared_keys, "key", mask_partitioning("key"), "count"
    )
    return shared_postings.groupBy("doc_id", "size").agg(*aggregations)


def _drop_template_bands(
    scratch: ScratchSpace,
    entries: DataFrame,
    sets: DataFrame,
    percent: int,
    followers: DataFrame,
) -> DataFrame:
    """Finalize the entries for ``linking`` once it is known which documents are linked to a leader.

    A hot band comes either from a large cluster of near duplicates, already connected through its leader, or from
    shared boilerplate, which would cause an all-pairs comparison. Documents outside large clusters therefore keep
    only the hot bands they share with such a cluster. Documents that lose a band fall back to prefix filtering on
    their rarest shingles, at least one of which is shared by any similar pair.
    """
    large_clusters = (
        followers.filter("linked")
        .groupBy("leader")
        .count()
        .filter(F.col("count") > CROWDED_BAND)
    )
    clustered = filter_by_keys(
        followers.filter("linked"), "leader", large_clusters.select("leader")
    )
    flagged = scratch.stage(
        lookup(entries, clustered, "doc_id", "doc_id", grouped=F.lit(True))
    )
    unclustered = flagged.filter("grouped IS NULL AND size(crowded) > 0")
    cluster_keys = flagged.filter("grouped").select(F.explode("crowded"))
    bridge_keys = filter_by_keys(
        project(unclustered, "doc_id", key=F.explode("crowded")), "key", cluster_keys
    )
    bridge_keys = bridge_keys.groupBy("doc_id").agg(
        F.collect_list("key").alias("leading_in")
    )
    flagged = flagged.join(scratch.stage(bridge_keys), "doc_id", "left")
    kept_hot_keys = F.when(F.col("grouped"), F.col("crowded")).otherwise(
        F.coalesce("leading_in", F.array())
    )

    prefixes = build_adaptive_prefixes(
        semi_join_ids(sets, flagged.filter(F.size(kept_hot_keys) < F.size("crowded"))),
        percent,
    )
    with_prefixes = lookup(flagged, prefixes, "doc_id", "doc_id", rare=F.struct("*"))
    band_keys = F.array_union(F.array_except("keys", "crowded"), kept_hot_keys)
    band_size_limits = F.array_repeat(
        F.expr(f"100 * size DIV {percent}"), F.size(band_keys)
    )
    return project(
        with_prefixes,
        "doc_id size",
        matches=F.lit(1),
        longest=F.greatest(
            F.when(F.size(kept_hot_keys) > 0, F.col("longest")),
            "rare.longest",
            F.lit(CROWDED_BAND),
        ),
        keys=F.concat(band_keys, F.coalesce("rare.keys", F.array())),
        reaches=F.concat(band_size_limits, F.coalesce("rare.reaches", F.array())),
    )


def minhash_components(
    docs: DataFrame, percent: int = 75, family: MinHash = MinHash()
) -> DataFrame:
    """Cluster documents that share an LSH band and have an exact Jaccard similarity of at least ``percent``.

    Output columns and edge-case handling match ``similarity_components``. There are no false positives, but a similar
    pair may be missed if no band matches. In exchange, candidate generation shuffles only a few keys per document.
    """

    def compute_profiles(chunk: pa.RecordBatch) -> Columns:
        hashes, offsets = compute_shingle_sets(chunk["text"], family.width)
        keys = family.band_keys(family.signatures(hashes, offsets))
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": compute_set_digests(hashes, offsets),
            "bands": arrays.list_array(keys, np.arange(len(offsets)) * family.bands),
        }

    docs = deduplicate_by_id(docs)
    with workspace(docs.sparkSession) as scratch:
        schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
        profiles = scratch.stage(map_chunks(docs, compute_profiles, schema))
        members = stage(with_representatives(profiles.drop("bands")))
        representatives = profiles.join(
            members.filter("doc_id = representative AND n_shingles > 0"),
            "doc_id",
            "semi",
        )
        entries = scratch.stage(_build_band_entries(representatives, family.bands))
        sets = scratch.stage(get_shingle_sets(docs, entries, family.width))
        finalize_entries = partial(
            _drop_template_bands, scratch, entries, sets, percent
        )
        return with_components(
            scratch, members, entries, sets, percent, finalize_entries
        )
