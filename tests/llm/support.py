"""Synthetic corpora and naive reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

TextsById = dict[int, str | None]

# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "count",
    "key",
    "size",
    "length",
    "start",
    "row",
    "block",
    "items",
    "n_words",
    "component_id",
    "_word",
]

EDGE_CASE_TEXTS: TextsById = {
    -7: None,
    -6: "",
    -5: " \n\t ",
    -4: "one",
    -3: "ONE",
    -2: "1 + 1 = 2",
    -1: "naïve 日本語 🙂 \0 text",
}


def generate_text(
    seed: int, num_words: int, syllables: str = "an be ci do el fu ga hi on ré st th"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "the", f"edit{seed}"])
    return " ".join(words)


def documents(
    spark: SparkSession, texts: TextsById, odd_rows: bool = False
) -> DataFrame:
    """Build a documents DataFrame from ``texts``.

    ``odd_rows`` adds a row with a null ID, an exact duplicate, and a duplicate ID whose text sorts lower.
    """
    rows = list(texts.items())
    if odd_rows:
        longest = max(rows, key=lambda row: len(row[1] or ""))
        rows += [(None, longest[1]), longest, (longest[0], longest[1][:-1])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    metadata_exprs = [
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    ]
    return df.selectExpr(
        "*", *metadata_exprs, *[f"'x' AS {name}" for name in CONFLICTING_COLUMNS]
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def links(texts: TextsById, percent: int = 75) -> dict[tuple[int, int], float]:
    shingle_sets = {
        doc_id: doc_shingles
        for doc_id, text in sorted(texts.items())
        if (doc_shingles := shingles(text))
    }
    pair_sizes = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a]) + len(shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
    )
    return {
        (a, b): overlap / (total - overlap)
        for a, b, overlap, total in pair_sizes
        if 100 * overlap >= percent * (total - overlap)
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_repeated_spans(
    texts: TextsById, length: int
) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    ngram_counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    spans = {}
    for doc_id, data in encoded.items():
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if ngram_counts[data[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        spans[doc_id] = [match.span() for match in re.finditer(b"\1+", covered)]
    return spans


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(text, benchmark_items, ngram_size):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize_words(item))
        for item_id, item in benchmark_items
        if tokenize_words(item)
    ):
        size = min(ngram_size, len(item))
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1)}
        for i in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            matched_positions.update(range(i, i + size))
            matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    first_mismatch = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[first_mismatch + (len(a) == len(b)) :] == b[first_mismatch + 1 :]


def reference_variant_groups(counts: dict[str, int]) -> list[tuple]:
    counts = {
        word: n for word, n in sorted(counts.items()) if len(word) >= 5 and n >= 3
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent_neighbor = {
        word: max(candidates, key=counts.get)
        for word, candidates in neighbors.items()
        if candidates
    }
    parents = {
        word: neighbor
        for word, neighbor in most_frequent_neighbor.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]
