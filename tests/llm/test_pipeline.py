"""The pipeline's stages on rows made up for the test, with missing and shared ids."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm.sentencepiece_codec import load_codec


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = ["red kites fly over the hill", "nine boats left the old harbour", "bread needs flour salt and time",
             "snow fell on the quiet town", "nine boats left the old harbour"]
    rows = list(zip([None, None, 7, 7, 3], texts, ["en"] * 5, ["web"] * 5, map(len, texts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert kept == {(None, texts[0]), (7, texts[2]), (7, texts[3]), (3, texts[4])}
    different = docs.where("doc_id is null or doc_id = 7")
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix):
        got = [r.text for r in stage(spark, different, "").collect()]
        assert set(got) == set(texts) and len(got) == (4 if stage is not corpus_pipeline.mix else 6)


#: Names that the stages' own steps use.
CLASHING = ("score", "lang_pred", "row_key", "kept", "n_removed", "copies", "copy", "row", "id", "key", "others")


@pytest.fixture(scope="module")
def clashing(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    return docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in CLASHING})


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=lambda stage: stage.__name__)
def test_stages_leave_other_columns_alone(spark, clashing, stage):
    got = stage(spark, clashing, "")
    assert got.dtypes == clashing.dtypes
    rows = got.collect()
    assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in CLASHING)
    assert stage(spark, clashing.where("false"), "").collect() == []


def test_whole_pipeline(spark, data_root):
    model = corpus_pipeline.tokenizer_file()
    setting = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).collect()
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == setting
    codec = load_codec(model)
    known = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()}
    assert len({r.doc_id for r in got}) > 0.3 * len(known)
    for row in got[:50]:
        assert codec.encode([row.decoded]).to_pylist() == [row.token_ids]
        assert len(row.decoded) <= len(known[row.doc_id])
