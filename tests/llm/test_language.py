import math
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.documents import read_corpus
from chartloom.llm.language import (
    PhraseCounter,
    cross_entropies,
    predict_language,
    language_predictions,
    train,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ne su",
    "bb": "str ung sch ei ö",
    "cc": "ка ло ми не су",
}


def reference_phrase_count(text, passages):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and any(
            text[start : end + 1] in passage for passage in passages
        ):
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, database=None, max_examples=50)
@given(
    st.lists(st.text("abc", min_size=1, max_size=30), min_size=1, max_size=3),
    st.lists(st.text("abcd"), min_size=1),
)
@pytest.mark.parametrize("lane_bytes", [3, 256])
def test_phrases_are_greedy_longest_matches(lane_bytes, passages, texts):
    counter, texts = PhraseCounter.of(passages), [
        *texts,
        passages[0] * 40,
        "a" * 1500,
        *texts,
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("chartloom.llm.language.LANE_BYTES", lane_bytes)
        actual = cross_entropies(pa.array(texts), {"only": counter})[:, 0]
    expected = [
        reference_phrase_count(text, passages)
        * counter.bits_per_phrase
        / max(len(text), 1)
        for text in texts
    ]
    assert actual.tolist() == pytest.approx(expected)


def test_predictions_match_full_text_python_reference(spark):
    references = {
        lang: [generate_text(seed, 150, syllables) for seed in range(3)]
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    }
    mixed_syllables = " ".join(SYLLABLES_BY_LANGUAGE.values())
    texts = {
        seed: f"{generate_text(seed, 200, [*SYLLABLES_BY_LANGUAGE.values(), mixed_syllables][seed % 4]).title()}, 12!"
        for seed in range(12)
    }

    def reference_prediction(text):
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())
        costs = []
        for lang, passages in references.items():
            passages = [passage.encode() for passage in passages]
            costs.append(
                (
                    reference_phrase_count(normalized, passages)
                    * math.log2(sum(map(len, passages)) + 256),
                    lang,
                )
            )
        (best_cost, lang), (second_cost, _) = sorted(costs)[:2]
        return lang, pytest.approx(1 - best_cost / second_cost)

    result = predict_language(
        documents(spark, texts),
        {lang: PhraseCounter.of(passages) for lang, passages in references.items()},
    )
    assert collect_by_id(result, "lang_pred", "score") == {
        doc_id: reference_prediction(text) for doc_id, text in texts.items()
    }


def test_held_out_accuracy(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    rows = (
        language_predictions(spark, sf_dir)
        .filter("held_out")
        .join(read_corpus(spark, sf_dir), "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows) > 150
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows_and_scores_full_text(spark):
    training_rows = [
        (lang, generate_text(seed, 80, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(20)
    ]
    training_rows += [training_rows[0]] * 500 + [
        (None, "ka lo"),
        ("dd", None),
        ("ee", "123"),
        ("tiny", "x"),
    ]
    model = train(spark.createDataFrame(training_rows, "lang string, text string"))
    assert list(model) == ["aa", "bb", "cc", "tiny"]
    texts = {
        1: f"{generate_text(1, 20_000, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(2, 200_000, SYLLABLES_BY_LANGUAGE['bb'])}",
        2: "ЛОМИ СУ",
    } | EDGE_CASE_TEXTS
    actual = collect_by_id(
        predict_language(documents(spark, texts), model), "lang_pred", "score"
    )
    assert (actual[1][0], actual[2][0]) == ("bb", "cc")
    assert actual[-7] == actual[-6] == actual[-5] == actual[-2] == ("und", 0)
    assert (
        predict_language(
            documents(spark, EDGE_CASE_TEXTS, odd_rows=True), model
        ).count()
        == len(EDGE_CASE_TEXTS) + 3
    )
    assert predict_language(documents(spark, {}), model).count() == 0


def test_ties_and_missing_labels(spark):
    docs = documents(spark, {1: "kalo"})
    counter = PhraseCounter.of(["ka lo"])
    assert collect_by_id(
        predict_language(docs, {"aa": counter, "bb": counter}), "lang_pred", "score"
    ) == {1: ("aa", 0)}
    assert collect_by_id(
        predict_language(docs, {"aa": counter}), "lang_pred", "score"
    ) == {1: ("aa", 1)}
    assert collect_by_id(predict_language(docs, train(docs)), "lang_pred", "score") == {
        1: ("und", 0)
    }
