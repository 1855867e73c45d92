import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.llm import repeats
from chartloom.llm.arrays import sizes_to_offsets
from chartloom.llm.repeats import build_bucket_rows, remove_repeats, sort_buckets
from chartloom.llm.suffixes import (
    PREFIX_BYTES,
    multikey_quicksort,
    find_repeated_windows,
)
from chartloom.sources.storage import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    reference_repeated_spans,
)

BYTE_FRAGMENTS = st.sampled_from(
    [b"\0" * 17, b"ab" * 9, b"\xff", b" ", bytes(range(40))]
)
BYTE_STRINGS = st.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join)


@settings(deadline=None, database=None)
@given(BYTE_STRINGS, st.integers(PREFIX_BYTES, 70))
def test_multikey_quicksort_orders_suffixes_and_marks_ties(data, length):
    windows = [data[start : start + length] for start in range(len(data) - length + 1)]
    order, tied = multikey_quicksort(
        data, np.arange(len(windows)), length, np.array([len(windows)])
    )
    ordered = [windows[index] for index in order]
    assert ordered == sorted(windows)
    assert tied.tolist() == [
        index > 0 and window == ordered[index - 1]
        for index, window in enumerate(ordered)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(BYTE_STRINGS, max_size=5),
    st.integers(PREFIX_BYTES, 70),
    st.sampled_from([7, 1000]),
)
def test_repeated_windows_never_cross_document_boundaries(texts, length, batch_size):
    windows = [
        text[start : start + length] for text in texts for start in range(len(text))
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("chartloom.llm.suffixes._SUFFIXES_AT_ONCE", batch_size)
        actual = find_repeated_windows(
            b"".join(texts), sizes_to_offsets([len(text) for text in texts]), length
        )
    assert actual.tolist() == [
        len(window) == length and windows.count(window) > 1 for window in windows
    ]


def make_repetitive_corpus():
    rng = random.Random(0)
    passage = generate_text(0, 70)
    texts = {
        1: "z" * 201,
        2: "y" * 200,
        3: "spam " * 3000,
        4: generate_text(4, 60_000) + generate_text(5, 50),
        5: generate_text(5, 50),
    }
    texts |= {
        6: f"<{generate_text(6, 99, 'a b c')[:200]}>",
        7: f"[{generate_text(6, 99, 'a b c')[:200]}]",
    }
    texts |= {
        8: f"<{generate_text(8, 99, 'a b c')[:199]}>",
        9: f"[{generate_text(8, 99, 'a b c')[:199]}]",
    }
    for doc_id in range(10, 400):
        # Few documents share the surrounding text, so windows extending past the passage repeat only once or twice.
        excerpt = passage[rng.choice([0, 0, 90]) : rng.choice([170, 230, 400])]
        texts[doc_id] = (
            f"{generate_text(rng.randrange(900), 12)} {excerpt} {generate_text(rng.randrange(900), 12)}"
        )
    return texts | EDGE_CASE_TEXTS


@pytest.mark.parametrize("spacing", [None, 40])
def test_remove_repeats_matches_brute_force(spark, spacing):
    texts = make_repetitive_corpus()
    result = remove_repeats(
        documents(spark, texts, odd_rows=True), sample_spacing=spacing
    )
    actual = collect_by_id(result, "spans", "n_bytes", "n_removed", "kept")
    assert {
        doc_id: [tuple(span) for span in row[0]] for doc_id, row in actual.items()
    } == reference_repeated_spans(texts, 200)
    for doc_id, (spans, n_bytes, n_removed, kept_bytes) in actual.items():
        data = bytearray((texts[doc_id] or "").encode())
        assert n_bytes == len(data)
        for start, end in reversed(spans):
            del data[start:end]
        assert (kept_bytes, n_removed) == (data, n_bytes - len(data))
    assert [actual[doc_id][2] for doc_id in (1, 2, 6, 8)] == [201, 0, 200, 0]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(BYTE_STRINGS, max_size=8), st.integers(PREFIX_BYTES, 70), st.integers(1, 9)
)
def test_pivot_bucketing_has_no_missed_or_spurious_repeats(contents, length, spacing):
    texts = dict(enumerate(content.decode("latin-1") for content in contents))
    input_schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lone": pa.list_(pa.int32())}
    )
    batch = pa.record_batch(
        [list(texts), list(texts.values()), [None] * len(texts)], input_schema
    )
    splitters = repeats._split_skewed_prefixes(
        pa.table(repeats._sample_suffixes(batch, length, spacing)), length
    )
    buckets = defaultdict(list)
    covered_offsets = {doc_id: set() for doc_id in texts}
    for columns in repeats._assign_buckets(
        (batch[index : index + 1] for index in texts), splitters, length, lanes=3
    ):
        for row in pa.table(columns).to_pylist():
            buckets[row["bucket"]].append(row)
    bucket_schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "text": pa.binary(),
        }
    )
    for rows in buckets.values():
        for span in repeats._sort_bucket(
            pa.Table.from_pylist(rows, bucket_schema), length
        ).to_pylist():
            covered_offsets[span["doc_id"]].update(range(span["start"], span["end"]))
    expected = reference_repeated_spans(texts, length)
    assert covered_offsets == {
        doc_id: {offset for span in expected[doc_id] for offset in range(*span)}
        for doc_id in texts
    }


def test_duplicate_windows_do_not_skew_buckets(spark):
    duplicates_df = documents(
        spark, dict.fromkeys(range(400), generate_text(1, 99, "a b")[:200])
    ).select("doc_id", "text")
    rows = build_bucket_rows(duplicates_df, 200, spacing=1).collect()
    assert {row.doc_id for row in rows} == set(range(400)) and not any(
        row.text for row in rows
    )
    assert max(Counter(row.bucket for row in rows).values()) < 80


def test_cost_scales_linearly_with_documents_sharing_a_passage(spark):
    def measure_cost_per_doc(n_docs):
        texts = {
            doc_id: f"{generate_text(doc_id, 70)} {generate_text(0, 120)} {generate_text(n_docs + doc_id, 70)}"
            for doc_id in range(n_docs)
        }
        bucketed_df = stage(
            build_bucket_rows(
                documents(spark, texts).select("doc_id", "text"), 200, spacing=500
            )
        )
        bucket_sizes = [
            size
            for _, size in bucketed_df.groupBy("bucket")
            .agg(F.sum(F.length("text")))
            .dropna()
            .collect()
        ]
        assert max(bucket_sizes) < 1 << 20
        return (
            np.array(
                [
                    bucketed_df.count(),
                    sum(bucket_sizes),
                    sort_buckets(bucketed_df, 200).count(),
                ]
            )
            / n_docs
        )

    baseline_cost = measure_cost_per_doc(1000)
    cost_at_2x = measure_cost_per_doc(2000)
    assert all(cost_at_2x < 1.15 * baseline_cost)
    assert cost_at_2x[-1] < 5


def test_whole_characters_aligns_spans_to_utf8_boundaries(spark):
    passage = generate_text(1, 60)
    docs = documents(spark, {1: f"a{passage}é!", 2: f"b{passage}è?"})
    assert collect_by_id(remove_repeats(docs, whole_characters=True), "kept") == {
        1: b"a!",
        2: b"b?",
    }


def test_empty_table_and_invalid_length(spark):
    assert remove_repeats(documents(spark, {})).count() == 0
    with pytest.raises(ValueError, match="length"):
        remove_repeats(documents(spark, {}), length=8)
