"""Every stage of the corpus pipeline on small rows; insults and addresses are made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "score double, n_words string, spans string, component_id string, predicted string"  # names of operators' results
)
PASSAGE = "which of these seven old bridges was opened to carts before the long war began"
MAIL = "Please write to jane.doe@example.com about it"


def plain_text(rng):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40))


def row(id, text):
    return (id, text, "en", "web", None if text is None else len(text), 77.0, "own", "own", "own", "own")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    clean = {i: plain_text(rng) for i in range(60)}
    toxic = {100 + i: f"{plain_text(rng)}. You are a stupid idiot and a pathetic moron. {plain_text(rng)}" for i in range(60)}
    return clean, toxic


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    clean, toxic = texts
    labels = [(i, 0) for i in clean] + [(i, 1) for i in toxic] + [(None, 1), (5, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, PASSAGE), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    odd = [row(200, None), row(201, ""), (None,) * 10, row(0, clean[0]), row(202, clean[1]), row(203, f"{clean[2]} {PASSAGE}"), row(204, MAIL)]
    documents = [row(i, t) for i, t in {**clean, **toxic}.items()] + odd
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_toxic_documents_go_and_all_others_stay_as_they_were(spark, docs, folder, texts):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert in_order(kept.collect()) == in_order(r for r in docs.collect() if r["doc_id"] not in texts[1])


def test_one_document_of_each_group_stays(spark, docs, folder, texts):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id IS NULL OR doc_id NOT BETWEEN 100 AND 199"), folder)
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: tuple(r) for r in kept.collect()}
    assert kept.count() == len(rows)
    assert set(rows) == {*texts[0], 200, 203, 204}  # 201 and the row of NULLs are empty too, 202 copies 1
    assert rows[0] == row(0, texts[0][0])


def test_documents_with_benchmark_passages_go(spark, docs, folder):
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert in_order(kept.collect()) == in_order(r for r in docs.collect() if r["doc_id"] != 203)


def test_personal_data_is_replaced_and_nothing_else(spark, docs, folder):
    found = corpus_pipeline.redact_personal_data(spark, docs, folder)
    assert found.columns == docs.columns
    redacted = MAIL.replace("jane.doe@example.com", "<EMAIL>")
    expected = [row(204, redacted) if r["doc_id"] == 204 else r for r in docs.collect()]
    assert in_order(found.collect()) == in_order(expected)


def test_tokens_of_every_document(spark, docs, folder):
    found = corpus_pipeline.tokenise(spark, docs, folder).collect()
    assert len(found) == docs.count()
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in found)
    assert {r["doc_id"] for r in found if not r["n_tokens"]} == {None, 200, 201}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_on_an_empty_table(spark, docs, folder, stage):
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_the_whole_pipeline(spark, folder, texts):
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {*texts[0], 200, 204}
