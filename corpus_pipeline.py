"""Turn raw documents into token ids for training, stage by stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import save
from marquee.llm.language_id import predict_languages, train_language_model
from marquee.llm.mixing import mix_sources
from marquee.llm.queries import tokenizer_file
from marquee.llm.sentencepiece_codec import encode_texts
from marquee.llm.simhash_dedup import simhash_components
from marquee.llm.suffix_dedup import remove_repeated_bytes
from marquee.sources.tables import read_table


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _short_batches(spark: SparkSession) -> None:
    """Send long texts to Python workers 500 at a time, not 10,000, to bound their memory.

    Spark reads the setting when a stage's result is computed; ``run`` puts it back at the end.
    """
    spark.conf.set(_BATCH_ROWS, "500")


def _row_key(*columns: str) -> Column:
    """128 bits that tell rows apart by these columns."""
    halves = [F.lpad(F.hex(F.xxhash64(*seed, *columns)), 16, "0") for seed in ([], [F.lit("second half")])]
    return F.unhex(F.concat(*halves))


# Each stage keeps all columns of a document in one struct, so that they may have any names.

def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text has letters and shows one known language more than all others.

    Null texts have no letters.  Every row is judged for itself, repeated rows alike.
    """
    _short_batches(spark)
    guessed = predict_languages(docs.select(F.struct("*").alias("row"), "text"), train_language_model(docs))
    return guessed.where("lang_pred != 'und' and score > 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, a null id only without others.

    Rows are told apart by id and text, so different texts may share an id.
    Documents without any word share a fingerprint, so one of them stays.
    """
    _short_batches(spark)
    keyed = docs.select(F.struct("*").alias("row"), _row_key("doc_id", "text").alias("row_key"), "doc_id", "text")
    groups = simhash_components(keyed, id_col="row_key", shingle=3, max_bits=2).select("row_key", "component_id").distinct()
    first = (keyed.select("row_key", "doc_id").distinct().join(groups, "row_key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")).select("first.row_key"))
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that an earlier document, or place, holds already.

    Texts keep whole characters; a document of which nothing is left goes.  A column ``n_chars``,
    if there is one, follows the text.  Null texts stay null.  Repeated rows are cut alike.
    """
    _short_batches(spark)
    others = F.struct(F.col("text").isNull().alias("no_text"), F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    cut = remove_repeated_bytes(docs.select("doc_id", "text", others.alias("others")), size=200, carry_col="others")
    text, was_cut = F.when(~F.col("others.no_text"), F.col("kept").cast("string")), F.col("n_removed") > 0
    columns = {c: F.col("others.row").getField(c) for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(was_cut, length).otherwise(columns["n_chars"])
    return cut.where(~was_cut | (F.trim(text) != "")).select(*[columns[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    Null sources are one source, null texts have no words.  Rows equal in all columns add up.
    """
    keyed = docs.select(F.struct("*").alias("row"), _row_key(*docs.columns).alias("row_key"), "text", "source")
    copies = mix_sources(keyed, id_col="row_key").groupBy("row_key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    return (keyed.dropDuplicates(["row_key"]).join(copies, "row_key")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with the text read back from them.

    Null texts have no ids.  Every row is encoded for itself, repeated rows alike.
    """
    _short_batches(spark)
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result and reading it again."""
    before = spark.conf.get(_BATCH_ROWS)
    try:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES:
            docs = save(stage(spark, docs, sf_dir), name)
        return docs
    finally:
        spark.conf.set(_BATCH_ROWS, before)
