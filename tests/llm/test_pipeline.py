"""The whole pipeline on a few documents that the test makes up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import prose

ITEM = " ".join(f"planted{i}" for i in range(12))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Clean documents, junk, a copy, a document with repeated lines and one with a benchmark passage."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    clean = [" ".join(f"{w}{d}x{i}" for i, w in enumerate(prose(d, 120).split())) for d in range(6)]
    boilerplate = "\n".join(" ".join(f"footer{i}word{k}" for k in range(6)) for i in range(5))
    texts = [*clean, "too short", None, "", clean[0], clean[1][:400] + " " + ITEM + " " + clean[2][:200],
             "First page " + clean[3][::-1] + "\n" + boilerplate, "Second page " + clean[4][::-1] + "\n" + boilerplate]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, removed_lines string, row int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_should_and_keep_the_rest(spark, data):
    docs, kept = spark.read.parquet(f"{data}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, data).persist()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality rules"]) == {0, 1, 2, 3, 4, 5, 9, 10, 11, 12}
    assert kept["line dedup"][11] == kept["quality rules"][11] and kept["line dedup"][12] == kept["quality rules"][12].split("\n")[0]
    assert set(kept["near dedup"]) == {0, 1, 2, 3, 4, 5, 10, 11, 12}
    assert set(kept["decontamination"]) == {0, 1, 2, 3, 4, 5, 11, 12}
    packed = corpus_pipeline.run(spark, data)
    assert {r.doc_id for r in packed.collect()} == set(kept["decontamination"])


def test_no_documents(spark, data):
    docs = spark.read.parquet(f"{data}/documents.parquet").where(F.lit(False)).withColumn("n_chars", F.lit(0))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data).isEmpty()
