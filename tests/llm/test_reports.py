"""Check full-corpus reports against pure Python reference implementations."""

import os
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chartloom.llm.decontamination import contamination_report
from chartloom.llm.jaccard import near_duplicate_components
from chartloom.llm.packing import packing_layout
from chartloom.llm.repeats import repeated_passage_report
from chartloom.llm.sharding import shard_manifest
from chartloom.llm.tokenization import DEFAULT_VOCABULARY
from tests.llm.support import (
    collect_by_id,
    reference_contamination,
    links,
    reference_connected_components,
    reference_repeated_spans,
    shingles,
)
from tests.support import values


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def test_repeated_passages(spark, folder, texts):
    expected = {}
    for doc_id, spans in reference_repeated_spans(texts, 200).items():
        kept_bytes = bytearray(original_bytes := texts[doc_id].encode())
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        expected[doc_id] = (
            len(original_bytes),
            len(original_bytes) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
    assert (
        collect_by_id(
            repeated_passage_report(spark, folder),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_near_duplicates(spark, folder, texts):
    component_ids = reference_connected_components(texts, links(texts))
    expected = {
        doc_id: (len(shingles(text)), component_ids[doc_id])
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(
            near_duplicate_components(spark, folder), "n_shingles", "component_id"
        )
        == expected
    )


def test_contamination(spark, folder, texts):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{folder}/benchmark.parquet").to_pylist()
    ]
    expected = {}
    for doc_id, text in texts.items():
        n_words, n_hit, matched_items = reference_contamination(text, items, 10)
        expected[doc_id] = (
            n_words,
            n_hit,
            len(matched_items),
            sha256(",".join(matched_items).encode()).hexdigest(),
            n_hit > 0,
        )
    report = contamination_report(spark, folder)
    assert (
        collect_by_id(
            report, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(row[-1] for row in expected.values())


def test_shard_manifest(spark, folder, texts):
    manifest = shard_manifest(spark, folder)
    expected = {
        doc_id: (len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert collect_by_id(manifest, "size", "text_crc32") == expected
    assert values(manifest, "shard slot") == [
        (shard, slot) for shard in range(8) for slot in range(len(texts) // 8)
    ]


def test_packing_layout_chunks(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = np.split(
            token_ids, range((len(token_ids) - 1) % 1024 + 1, len(token_ids), 1024)
        )
        expected += [
            (doc_id, index, len(chunk), crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]
    assert (
        values(packing_layout(spark, folder), "doc_id piece length ids_crc32")
        == expected
    )


def test_packing_is_contiguous_with_minimal_padding(spark, data_dir):
    sequence_lengths = Counter()
    for sequence_id, offset, length in values(
        packing_layout(spark, f"{data_dir}/sf0.01"), "sequence_id offset length"
    ):
        assert offset == sequence_lengths[sequence_id] <= 1024 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) * 1024 < 1.01 * sequence_lengths.total()
