import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from chartloom.llm.packing_plan import best_fit_decreasing, plan_packing
from chartloom.llm.token_files import (
    to_arrow_uri,
    count_tokens,
    list_token_files,
    write_token_files,
)
from chartloom.llm.tokenization import DEFAULT_VOCABULARY, CachingEncoder
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    " ",
    "'s",
    "'",
    "a",
    "Word",
    "é",
    "7",
    ".",
    ",!",
    "<|endoftext|>",
    "🙂",
]
TEXTS = {
    doc_id: generate_text(doc_id, doc_id * 9) for doc_id in range(120)
} | EDGE_CASE_TEXTS
TEXTS |= {
    200: generate_text(1, 60_000),
    201: " a" * 1023,
    202: " a" * 1024,
    203: "a <|endoftext|> b",
}


@cache
def encoders(special_as_text, name=DEFAULT_VOCABULARY):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = special_as_text
    return (
        CachingEncoder(tokenizer_json, special_as_text),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@pytest.mark.parametrize("options", [(False,), (True,), (False, "word_bpe_49k.json")])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_caching_encoder_matches_reference_tokenizer(options, texts):
    encoder, reference_encode = encoders(*options)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:])[:-1]] == [
        [*reference_encode(text), 2] for text in texts
    ]


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 7), ("<u4", 1000)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_tokens
):
    rng, expected = random.Random(0), []
    (tmp_path / "empty.bin").touch()
    for filename, trailing_tokens in (("closed one.bin", 0), ("open.bin", 30)):
        sizes = [rng.choice([0, 1, 6, 7, 50]) for _ in range(40)]
        # A read misaligned by one byte would mistake two adjacent 0x0201 tokens for the separator.
        ids = [token for size in sizes for token in [0x0201] * size + [0x0102]] + [
            5
        ] * trailing_tokens
        np.array(ids, dtype).tofile(tmp_path / filename)
        offsets = [0, *accumulate(size + 1 for size in sizes)]
        expected += [
            (filename[0], n, offsets[n], size, n < 40)
            for n, size in enumerate(sizes + [trailing_tokens] * bool(trailing_tokens))
        ]
    files_df = list_token_files(spark, str(tmp_path))
    files_df = (
        files_df.union(files_df)
        .union(spark.sql("SELECT string(NULL)"))
        .selectExpr("path", "1 AS first", "2 AS ends")
    )
    actual = count_tokens(files_df, 0x0102, dtype, block_tokens).collect()
    assert (
        sorted((row.path.rpartition("/")[2][0], *row[1:]) for row in actual) == expected
    )


def test_converts_paths_to_pyarrow_uris():
    expected = {
        "s3a://bucket/a b/100%": "s3://bucket/a%20b/100%25",
        "hdfs://namenode:8020/tokens": "hdfs://namenode:8020/tokens",
        "file:/data/a b": "file:///data/a%20b",
        "file:///data/#1?": "file:///data/%231%3F",
        "/data/12:00": "file:///data/12%3A00",
    }
    assert {path: to_arrow_uri(path) for path in expected} == expected


def test_writes_null_and_duplicate_ids_to_path_with_special_characters(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [(None, "a"), (1, "a b"), (1, "a b")], "doc_id long, text string"
    )
    manifest_df = write_token_files(docs_df, f"file:{tmp_path}/100% of the tokens")
    counts_df = (
        count_tokens(manifest_df)
        .join(manifest_df, ["path", "ordinal"])
        .select("doc_id", "n_tokens")
    )
    assert Counter(map(tuple, counts_df.collect())) == {(None, 1): 1, (1, 2): 2}


def test_written_token_counts_match_reference_tokenizer(spark, tmp_path):
    manifest_df, (_, reference_encode) = write_token_files(
        documents(spark, TEXTS), str(tmp_path)
    ), encoders(True)
    counts_df = count_tokens(manifest_df, block_tokens=5000).join(
        manifest_df, ["path", "ordinal"]
    )
    assert collect_by_id(counts_df, "n_tokens") == {
        doc_id: len(reference_encode(text)) for doc_id, text in TEXTS.items()
    }
    assert (
        count_tokens(write_token_files(documents(spark, {}), str(tmp_path))).count()
        == 0
    )


@pytest.mark.parametrize("planner", [plan_packing, best_fit_decreasing])
@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_packing_plan_assigns_each_chunk_exactly_once(planner, histogram):
    plan = planner(histogram, 30)
    packed_counts = Counter()
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= 30 and count > 0
        packed_counts += {length: pattern.count(length) * count for length in pattern}
    assert packed_counts == histogram


def test_packing_plan_is_near_optimal():
    @cache
    def find_min_bins(lengths, loads=()):
        if not lengths:
            return len(loads)
        candidates = (
            (*loads[:i], load + lengths[0], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        )
        return min(
            find_min_bins(lengths[1:], tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= 30
        )

    rng = random.Random(0)
    cases = [tuple(rng.choices(range(1, 31), k=9)) for _ in range(300)]
    excess_bins = Counter(
        plan_packing(Counter(lengths), 30).total() - find_min_bins(lengths)
        for lengths in cases
    )
    assert set(excess_bins) <= {0, 1} and excess_bins[0] >= 290


def test_exact_fit_packing_uses_fewer_bins_than_best_fit_decreasing():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert plan_packing(histogram, 100) == {(51, 26, 23): 6, (27, 27, 23, 23): 3}
    assert best_fit_decreasing(histogram, 100).total() == 11


def test_documents_round_trip_through_packed_sequences(spark):
    packed_df, (_, reference_encode) = pack(
        tokenize_and_chunk(documents(spark, TEXTS, odd_rows=True))
    ), encoders(False)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = {doc_id: [] for doc_id in TEXTS}
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 1024
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == {
        doc_id: [*reference_encode(text), 2] for doc_id, text in TEXTS.items()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 1024
    )
    assert pack(tokenize_and_chunk(documents(spark, {}))).count() == 0
