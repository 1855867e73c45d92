import pytest

from chartloom.llm.documents import read_corpus
from corpus_pipeline import STAGES, run
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)

EXPECTED_DTYPES = [
    ("doc_id", "bigint"),
    ("text", "string"),
    ("lang", "string"),
    ("source", "string"),
    ("n_chars", "bigint"),
]
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 30_000 if doc_id == 0 else 300)
    for doc_id in range(100)
}
PASSAGE = generate_text(1000, 60)
ITEM = generate_text(1001, 20)
DIRTY_DOCS = {
    200: "buy!!! now$$$ " * 300,
    201: CLEAN_DOCS[1],
    202: apply_random_edits(CLEAN_DOCS[2], 1, 3),
    203: f"{generate_text(203, 300)} {PASSAGE}",
    204: f"{PASSAGE} {generate_text(204, 300)}",
    205: f"{generate_text(205, 300)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(
        spark, CLEAN_DOCS | DIRTY_DOCS | EDGE_CASE_TEXTS, odd_rows=True
    ).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, 1, 0) for doc_id in range(60)] + [
        (200, 0, None),
        (None, 1, 0),
        (70, None, None),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_stages_remove_dirty_content_and_preserve_clean_documents(
    spark, folder, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage_fn):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = {row.doc_id: row.text for row in docs.collect()}
            assert name == "quality" or (
                docs.dtypes == EXPECTED_DTYPES
                and docs.filter("n_chars <> length(text)").isEmpty()
            )
            return stage_fn(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [spy_on_stage(*stage) for stage in STAGES]
    )
    packed_df = run(spark, folder)
    assert {row.doc_id for row in packed_df.collect()} == set(stage_inputs["packing"])
    assert not {200, -7, -6, -5} & set(stage_inputs["near_duplicates"])
    assert {201, 202} <= set(stage_inputs["near_duplicates"]) - set(
        stage_inputs["repeated_passages"]
    )
    trimmed_texts = {
        203: f"{generate_text(203, 300)} ",
        204: f" {generate_text(204, 300)}",
        205: f"{generate_text(205, 300)} ",
    }
    assert {
        doc_id: text for doc_id, text in stage_inputs["packing"].items() if doc_id >= 0
    } == CLEAN_DOCS | trimmed_texts


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_passages", "decontamination"]
)
def test_downstream_stages_preserve_edge_case_texts(spark, folder, name):
    actual = collect_by_id(
        dict(STAGES)[name](
            spark, documents(spark, EDGE_CASE_TEXTS, odd_rows=True), folder
        ),
        "text",
    )
    assert actual == {
        doc_id: text
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if (name, text) != ("near_duplicates", "ONE")
    }


@pytest.mark.parametrize(("name", "function"), STAGES, ids=dict(STAGES))
def test_empty_table(spark, folder, name, function):
    assert function(spark, read_corpus(spark, folder).limit(0), folder).count() == 0
