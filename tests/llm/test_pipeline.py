"""The stages of the corpus pipeline, on real documents with odd rows among them."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm.jobs import table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    """Documents, a copy of one, one with a benchmark item, and rows without text or source; made-up columns with clashing names."""
    docs = table(spark, folder, "documents")
    item = table(spark, folder, "benchmark").orderBy("item_id").first().text
    longest = docs.where("n_chars < 3000").orderBy(F.desc("n_chars")).first()
    more = [longest.asDict() | {"doc_id": 10 ** 6}, longest.asDict() | {"doc_id": 10 ** 6 + 1, "text": f"{longest.text}\n{item}"},
            longest.asDict() | {"doc_id": 10 ** 6 + 2, "text": None, "source": None}, longest.asDict() | {"doc_id": 10 ** 6 + 3, "text": ""}]
    out = docs.unionByName(spark.createDataFrame(more, docs.schema))
    return out.withColumns({"kept": F.lit("mine"), "badness": F.lit("mine"), "hash": F.lit("mine"), "component_id": F.lit("mine")}).persist()


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_every_stage_keeps_columns_and_only_drops_rows(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).persist()
        assert out.columns == docs.columns, name
        assert ids(out) <= ids(docs) and out.where("kept != 'mine' or badness != 'mine' or hash != 'mine' or component_id != 'mine'").isEmpty(), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_stages_take_effect(spark, docs, folder):
    copy, leak, no_text, empty = range(10 ** 6, 10 ** 6 + 4)
    good = ids(corpus_pipeline.good_documents(spark, docs, folder))
    labels = table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    clean = ids(labels.join(docs, "doc_id"))
    assert len(good & clean) >= .9 * len(clean) and not good & {no_text, empty}
    assert {no_text, empty} <= ids(corpus_pipeline.one_of_each_group(spark, docs, folder)) and copy not in ids(corpus_pipeline.one_of_each_group(spark, docs, folder))
    assert leak not in (left := ids(corpus_pipeline.without_benchmark(spark, docs, folder))) and {copy, no_text, empty} <= left
    mixed = corpus_pipeline.mixed(spark, docs, folder)
    assert not ids(mixed) & {no_text, empty} and mixed.where("taken != size").isEmpty()


def test_whole_run_leaves_no_copies_and_no_leaks(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    taken = out.dropDuplicates(["doc_id"])
    assert 0 < taken.count() < table(spark, folder, "documents").count()
    assert ids(corpus_pipeline.one_of_each_group(spark, taken, folder)) == ids(corpus_pipeline.without_benchmark(spark, taken, folder)) == ids(taken)
