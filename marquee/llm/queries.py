"""Training-data queries by name: each takes (spark, tables folder) and covers a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_pair_codec
from marquee.llm.embedding_dedup import embedding_components
from marquee.llm.language_id import predict_languages, train_language_model
from marquee.llm.lexical_search import rank_documents
from marquee.llm.lm_scoring import score_texts, train_suffix_tree
from marquee.llm.mixing import mix_sources
from marquee.llm.neighbours import nearest_neighbours
from marquee.llm.prefix_trie import end_digests, prefix_trie
from marquee.llm.sentencepiece_codec import encode_texts
from marquee.llm.simhash_dedup import simhash_components
from marquee.llm.substring_dedup import remove_repeated_words
from marquee.llm.suffix_dedup import remove_repeated_bytes
from marquee.sources.tables import read_table


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")


def _fold(folds: int) -> Column:
    """A document's fold: the same for an id in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = _documents(spark, tables).withColumn("held_out", _fold(4) == 2)
    model = train_language_model(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")


def repeated_words_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the 35-word sequences that occur more than once, as counts and a digest."""
    cut = remove_repeated_words(_documents(spark, tables), size=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of documents at most two bits apart."""
    groups = simhash_components(_documents(spark, tables), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other rows of every twentieth embedding."""
    found = nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, and the one to keep of each."""
    return embedding_components(read_table(spark, tables, "embeddings"), threshold=0.9)


def repeated_bytes_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once, as counts, a digest and text.

    The digest is that of the exact bytes.  In ``text``, what is left of a cut character is a replacement mark.
    """
    cut = remove_repeated_bytes(_documents(spark, tables), size=400, keep_first=False, whole_characters=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mix_sources(_documents(spark, tables)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text read back from them."""
    return encode_texts(_documents(spark, tables), tokenizer_file())


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of every document, learned from six of seven folds."""
    docs = _documents(spark, tables)
    tree = train_suffix_tree(docs.where(_fold(7) != 2))
    return (score_texts(docs, tree)
            .select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                    F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def byte_pair_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text read back from them."""
    encoded = byte_pair_codec.encode_texts(_documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return rank_documents(_documents(spark, tables), read_table(spark, tables, "benchmark"), k=20)


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations, with a digest of the ids that end at each."""
    trie = prefix_trie(turns, conversations)
    return (trie.nodes.join(end_digests(trie.ends), ["conv_id", "depth"], "left")
            .fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]))
