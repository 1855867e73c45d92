import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.automaton import FlatAutomaton, SuffixAutomaton
from chartloom.llm.decontamination import decontaminate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    reference_contamination,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abcd", max_size=30),
    st.none() | st.integers(1, 4),
)
def test_automaton_tracks_longest_match(items, text, max_length):
    automaton, text = FlatAutomaton(SuffixAutomaton(map(str.encode, items))), text * 5
    symbols = np.frombuffer(text.encode(), np.uint8)
    actual = automaton.matches(
        symbols, np.array([0]), np.array([len(text)]), max_length or 1000
    )[1].tolist()
    expected = [
        max(
            size
            for size in range(min(end, max_length or end) + 1)
            if any(text[end - size : end] in item for item in [*items, ""])
        )
        for end in range(1, len(text) + 1)
    ]
    assert actual == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"part_bytes": 200}, {"part_bytes": 400, "pass_bytes": 1}]
)
def test_hits_match_brute_force(spark, monkeypatch, sizes):
    if "pass_bytes" not in sizes:
        monkeypatch.setattr(
            "chartloom.llm.decontamination._find_hits",
            lambda *_: pytest.fail("A second pass."),
        )
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "7"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(3, 14))) for item_id in range(30)]
    items += [
        items[0],
        (1, random_text(9)),
        (None, random_text(4)),
        (31, None),
        (32, "?!"),
        (33, "One"),
        (100, items[2][1]),
    ]
    texts = (
        {doc_id: random_text(rng.randint(0, 90)) for doc_id in range(200)}
        | {200: random_text(20_000)}
        | EDGE_CASE_TEXTS
    )
    docs = documents(spark, texts, odd_rows=True)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    actual = collect_by_id(
        decontaminate(docs, benchmark, window=6, **sizes), "n_words", "n_hit", "items"
    )
    assert actual == {
        doc_id: reference_contamination(text, items, 6)
        for doc_id, text in texts.items()
    }


def test_removes_matched_spans_and_rejects_mostly_contaminated_documents(spark):
    item = generate_text(1, 14)
    clean_text = generate_text(2, 30, "x y z")
    nine_word_prefix = " ".join(item.split()[:9])
    docs = documents(
        spark,
        {
            1: f"{clean_text} ({item}) é",
            2: f"Q: {item}?",
            3: f"{nine_word_prefix} {clean_text}",
            4: None,
        },
    )
    result = decontaminate(
        docs,
        spark.createDataFrame([(5, item)], ITEMS_SCHEMA),
        "source",
        "items",
        "n_words",
    )
    assert result.columns == [
        "doc_id",
        "source",
        "text",
        "n_words",
        "n_hit",
        "items",
        "rejected",
    ]
    assert collect_by_id(result, "text", "rejected", "source") == {
        1: (f"{clean_text} () é", False, "web"),
        2: ("Q: ?", True, "web"),
        3: (f"{nine_word_prefix} {clean_text}", False, "web"),
        4: (None, False, "web"),
    }


def test_empty_tables(spark):
    assert collect_by_id(
        decontaminate(
            documents(spark, {1: "a b"}), spark.createDataFrame([], ITEMS_SCHEMA)
        ),
        "n_hit",
    ) == {1: 0}
    assert (
        decontaminate(
            documents(spark, {}), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
