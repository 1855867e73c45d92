import math
import re
import struct
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chartloom.llm.documents import read_corpus
from chartloom.llm.quality import (
    count_ngrams,
    exemplary_documents,
    gumbel_top_k,
    importance_resample,
    log_ratios,
    quality_selection,
    toxic_documents,
    compute_importance_weights,
    compute_leave_one_out_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


@pytest.mark.parametrize(("scale", "toxic_kept"), [("sf0.1", 0.1), ("sf0.01", 0.5)])
def test_retains_held_out_good_documents_and_filters_low_quality_and_toxic(
    spark, data_dir, scale, toxic_kept
):
    sf_dir = str(data_dir / scale)
    good_df, toxic_df = (
        read(spark, sf_dir).filter("doc_id % 4 > 0")
        for read in (exemplary_documents, toxic_documents)
    )
    result = importance_resample(read_corpus(spark, sf_dir), good_df, unwanted=toxic_df)
    held_out_df = result.join(
        read_corpus(spark, sf_dir, "labels").filter("doc_id % 4 = 0"), "doc_id"
    )
    rate_rows = (
        held_out_df.groupBy("quality", "toxic")
        .agg(F.avg(F.expr("int(selected AND NOT unwanted)")))
        .collect()
    )
    retention_rates = {
        (quality, is_toxic): rate for quality, is_toxic, rate in rate_rows
    }
    assert (
        retention_rates[1, 0] > 0.99
        and retention_rates[0, 0] < 0.1
        and retention_rates[1, 1] < toxic_kept
    )


def test_toxic_terms_are_not_learned_from_duplicates_of_one_text(spark):
    # Placeholder words for insults and for harmless rare words.
    insults = "grolk snarv blurk drazz"
    harmless = "quill yew vex jinx"
    target = {doc_id: generate_text(doc_id, 300) for doc_id in range(1000, 1400)}
    unwanted = {
        doc_id: f"{generate_text(doc_id, 300)} {insults}"
        for doc_id in range(2000, 2030)
    }
    duplicated_text = f"{generate_text(3000, 300)} {harmless} {insults}"
    unwanted |= {
        doc_id: apply_random_edits(duplicated_text, doc_id, doc_id % 3)
        for doc_id in range(3000, 3300)
    }
    raw = {doc_id: generate_text(doc_id, 300) for doc_id in range(400)}
    raw |= {
        400: f"{generate_text(400, 300)} {harmless}",
        401: f"{generate_text(401, 300)} {insults}",
    }
    raw[402] = f"{insults} {generate_text(402, 3000)}"
    unwanted = documents(spark, unwanted | EDGE_CASE_TEXTS, odd_rows=True)
    result = importance_resample(
        documents(spark, raw), documents(spark, target), k=401, unwanted=unwanted
    )
    assert {
        doc_id
        for doc_id, flagged in collect_by_id(result, "unwanted").items()
        if flagged
    } == {401, 402}


def test_unseen_variants_of_toxic_terms_flag_document_without_changing_selection(spark):
    # Placeholder stems for insults, with a different suffix in every text.
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 300)} grolk{doc_id} snarv{doc_id}"
        for doc_id in range(2000, 2031)
    }
    raw = {
        1: generate_text(1, 300),
        2: f"{generate_text(2, 300)} grolks grolks",
        3: toxic_texts.pop(2030),
    }
    target_df = documents(
        spark, {doc_id: generate_text(doc_id, 300) for doc_id in range(1000, 1100)}
    )
    result = importance_resample(
        documents(spark, raw), target_df, k=3, unwanted=documents(spark, toxic_texts)
    )
    assert collect_by_id(result, "unwanted", "selected") == {
        1: (False, True),
        2: (False, True),
        3: (True, True),
    }


def test_retains_good_documents_with_few_labels(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    good_df = exemplary_documents(spark, sf_dir)
    result = importance_resample(
        read_corpus(spark, sf_dir), good_df.filter("doc_id % 4 > 0")
    )
    labelled_df = result.join(
        read_corpus(spark, sf_dir, "labels").filter("toxic = 0"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.25


@pytest.mark.parametrize("labelled", [False, True])
def test_filters_only_spam_when_a_third_of_corpus_is_duplicates(spark, labelled):
    good_texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(600)}
    duplicates = {
        doc_id: apply_random_edits(generate_text(1000, 300), doc_id, doc_id % 2)
        for doc_id in range(1000, 1300)
    }
    raw_df = documents(spark, good_texts | duplicates | {2000: "buy!!! now$$$ " * 300})
    target_df = raw_df.filter(
        f"doc_id % 3 = 0 AND doc_id < {2000 if labelled else 1000}"
    )
    assert set(
        collect_by_id(
            importance_resample(raw_df, target_df).filter("NOT selected"), "key"
        )
    ) == {2000}


def test_leave_one_out_weight_matches_model_refitted_without_document(spark):
    target_df = documents(
        spark,
        {doc_id: generate_text(doc_id, 200) for doc_id in range(10)} | EDGE_CASE_TEXTS,
    )
    raw_counts = np.random.default_rng(0).integers(0, 50, 256)
    actual = collect_by_id(
        compute_leave_one_out_weights(
            target_df, count_ngrams(target_df, 256), raw_counts
        ),
        "log_weight",
    )
    refitted_ratios = log_ratios(
        count_ngrams(target_df.filter("doc_id <> 3"), 256), raw_counts
    )
    assert actual[3] == pytest.approx(
        collect_by_id(
            compute_importance_weights(target_df, refitted_ratios, np.zeros(1 << 20)),
            "log_weight",
        )[3]
    )
    assert actual[-7] is actual[-6] is actual[-5] is None


@pytest.mark.parametrize("weighed_tokens", [None, 16])
def test_weights_and_selection_match_unhashed_ngram_reference(spark, weighed_tokens):
    def ngram_counts(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
        return Counter([*tokens, *zip([None, *tokens], tokens, strict=False)])

    def gumbel_noise(doc_id):
        hashed = xxhash.xxh64_intdigest(
            struct.pack("<i", 0), xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
        )
        return -math.log(-math.log(((hashed >> 12) + 0.5) / 2**52))

    # There are few enough distinct n-grams to avoid hash bucket collisions.
    target = {
        doc_id: generate_text(doc_id, 30, "a a a b") for doc_id in range(100, 130)
    }
    raw = {
        doc_id: f"{generate_text(doc_id % 35, 5 + doc_id % 35, 'a b').title()}?!"
        for doc_id in range(40)
    }
    target_counts, raw_counts = (
        sum(map(ngram_counts, texts.values()), Counter()) for texts in (target, raw)
    )
    scale = target_counts.total() / raw_counts.total()
    weights = {}
    for doc_id, doc_counts in zip(raw, map(ngram_counts, raw.values()), strict=True):
        total = sum(
            n * math.log((target_counts[ngram] + 10) / (raw_counts[ngram] * scale + 10))
            for ngram, n in doc_counts.items()
        )
        weights[doc_id] = total / max(
            doc_counts.total() / 2 / (weighed_tokens or math.inf), 1
        )
    selected_ids = sorted(
        raw, key=lambda doc_id: weights[doc_id] + gumbel_noise(doc_id)
    )[-10:]
    options = {
        "buckets": 1 << 22,
        "share": 0.25,
        "weighed_tokens": weighed_tokens,
        "copies_once": False,
    }
    result = importance_resample(
        documents(spark, raw), documents(spark, target), **options
    )
    assert collect_by_id(result, "log_weight", "selected") == {
        doc_id: (pytest.approx(weights[doc_id]), doc_id in selected_ids)
        for doc_id in raw
    }


def test_quality_selection_selects_highest_keys(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    rows = sorted(
        quality_selection(spark, sf_dir).collect(), key=lambda row: row.key or -math.inf
    )
    assert len(rows) == read_corpus(spark, sf_dir).count()
    assert [selected for selected, _ in groupby(row.selected for row in rows)] == [
        False,
        True,
    ]


def test_top_k_is_exact_and_proportional_to_weights(spark):
    weighted_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.log(F.col("id") % 2 * 3 + 1).alias("log_weight")
    )
    result = gumbel_top_k(weighted_df, 2000)
    selected_ids = {row.doc_id for row in result.filter("selected").collect()}
    assert selected_ids == {
        row.doc_id for row in result.orderBy(F.desc("key")).take(2000)
    }
    assert sum(doc_id % 2 for doc_id in selected_ids) / 2000 == pytest.approx(
        0.8, abs=0.03
    )
    assert [
        gumbel_top_k(weighted_df, k).filter("selected").count() for k in (0, 10**6)
    ] == [0, 60_000]
    small_df = weighted_df.filter("doc_id < 9")
    assert gumbel_top_k(small_df.union(small_df), 3).filter("selected").count() == 4


def test_edge_case_rows(spark):
    spam_texts = {doc_id: "buy!!! now$$$ " * 50 for doc_id in range(100, 120)}
    texts = (
        {
            doc_id: generate_text(doc_id, 100_000 if doc_id == 0 else 200)
            for doc_id in range(40)
        }
        | spam_texts
        | EDGE_CASE_TEXTS
    )
    target_df = documents(
        spark,
        {doc_id: generate_text(doc_id, 300) for doc_id in range(500, 600)}
        | EDGE_CASE_TEXTS,
    )
    actual = collect_by_id(
        importance_resample(documents(spark, texts, odd_rows=True), target_df, k=44),
        "log_weight",
        "selected",
    )
    assert {doc_id for doc_id, (_, selected) in actual.items() if not selected} == {
        -7,
        -6,
        -5,
        *spam_texts,
    }
    assert actual[-7] == actual[-6] == actual[-5] == (None, False)
    assert len({actual[doc_id] for doc_id in spam_texts}) == 1


def test_empty_tables(spark):
    docs = documents(spark, {1: "a b", 2: None})
    empty_df = documents(spark, {})
    assert collect_by_id(importance_resample(docs, empty_df), "selected") == {
        1: True,
        2: False,
    }
    assert collect_by_id(
        importance_resample(docs, empty_df, unwanted=docs), "selected"
    ) == {1: True, 2: False}
    assert importance_resample(empty_df, docs, unwanted=empty_df).count() == 0
