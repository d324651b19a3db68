"""Rank documents for queries by shared words, as products of dense matrices.

The words of a block of queries make a small vocabulary.  One matrix holds what each word weighs
in each query, another how much each of a tile of documents is about each word.  Their product
scores every document of the tile for every query.  All numbers are whole and every sum stays
below 2^53, so products in float64 are exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import number_top_per_group

#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: No impact reaches this, and no sum of weights times impacts may reach 2^53.
_IMPACT = 10 ** 6
_MOST_WEIGHT = 2 ** 53 // _IMPACT
#: Queries and bytes of their texts that are matched in one pass over the documents.
_BLOCK_QUERIES, _BLOCK_BYTES = 2000, 4 << 20
#: Documents, and matrix cells, of a tile.
_TILE, _CELLS = 256, 1 << 22
_QUERY = "query long"


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass
class Corpus:
    """What a pass over all documents counts; ``holding`` has the documents that hold each term."""

    documents: int
    length: int
    holding: np.ndarray


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", query_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query: ``query_col``, ``rank``, ``id_col``, ``score``.

    Terms count more if few documents hold them, and less for every further occurrence and in long
    documents.  Only scores above 0 are listed; equal ones go to the smaller id, a null id first.
    Queries are taken in blocks of limited size, each matched with all documents in one pass.
    Null texts hold no terms.  Repeated document rows are documents of their own; equal rows of
    ``queries`` count once, and rows that share an id but not the text are ranked apart.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    wanted = queries.select(F.col(query_col).alias("item"), F.col(text_col).alias("text")).where("text is not null").distinct()
    schema = f"item {queries.schema[query_col].dataType.simpleString()}, {_QUERY}"
    found = None
    for items in _blocks(wanted.orderBy("item", "text").toLocalIterator()):
        block = _search(texts, [terms(text) for _, text in items], k, id_type)
        names = docs.sparkSession.createDataFrame([(item, i) for i, (item, _) in enumerate(items)], schema)
        block = block.join(F.broadcast(names), "query").drop("query")
        found = block if found is None else found.union(block)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"{schema.split(',')[0]}, rank int, id {id_type}, score long")
    return found.select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _blocks(rows: Iterator) -> Iterator[list]:
    block, size = [], 0
    for row in rows:
        if block and (len(block) == _BLOCK_QUERIES or size + len(row.text) > _BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text)
    if block:
        yield block


def _search(texts: DataFrame, queries: list[list[bytes]], k: int, id_type: str) -> DataFrame:
    """``(query, rank, id, score)`` for a block of queries, numbered in order."""
    number = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(queries)))}
    corpus = _counted(texts, number)
    weights = np.array([floor(1000 * log((2 * corpus.documents + 2) / (2 * int(df) + 1))) for df in corpus.holding], np.int64)
    matrix, owner = _query_matrix([[number[t] for t in q] for q in queries], weights)
    best = texts.mapInArrow(_best(number, matrix, owner, corpus, k), f"{_QUERY}, id {id_type}, score long")
    order = [F.desc("score"), F.asc_nulls_first("id")]
    # Every task has k rows for a query at most; groups of tasks agree on theirs first.
    near = number_top_per_group(best.withColumn("part", F.spark_partition_id() % 64), ["query", "part"], order, k)
    return number_top_per_group(near.drop("part", "rank"), ["query"], order, k).select("query", "rank", "id", "score")


def _counted(texts: DataFrame, number: dict[bytes, int]) -> Corpus:
    """Documents with terms, all their terms, and for each known term the documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count documents and terms.
        totals = np.zeros(len(number) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = terms(text.as_py())
                held = set(words) & number.keys()
                totals[np.fromiter(map(number.__getitem__, held), np.int64, len(held))] += 1
                totals[-2:] += bool(words), len(words)
        place = np.flatnonzero(totals)
        yield pa.record_batch({"place": place, "n": totals[place]})

    totals = np.zeros(len(number) + 2, np.int64)
    for place, n in texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return Corpus(int(totals[-2]), int(totals[-1]), totals[:-2])


def _query_matrix(queries: list[list[int]], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of terms (columns) in queries (rows), and the query of each row.

    A query whose weights could add up to 2^53 with any document is dealt to several rows.
    """
    rows, owner = [], []
    most = _MOST_WEIGHT - int(weights.max(initial=0))
    for query, numbers in enumerate(queries):
        numbers = np.array(numbers, np.int64)
        part = np.cumsum(weights[numbers]) // most
        for nth in np.unique(part):
            rows.append(np.bincount(numbers[part == nth], weights[numbers[part == nth]], len(weights)))
            owner.append(query)
    return np.array(rows).reshape(-1, len(weights)), np.array(owner, np.int64)


def _impacts(tf: np.ndarray, size: int, corpus: Corpus) -> np.ndarray:
    """How much a document of ``size`` terms is about terms that it holds ``tf`` times."""
    longer = 75 + 25 * size * corpus.documents // max(corpus.length, 1)
    return 10 ** 9 * tf // (1000 * tf + 12 * longer)


def _best(number: dict[bytes, int], matrix: np.ndarray, owner: np.ndarray, corpus: Corpus, k: int) -> Callable:
    """The best ``k`` documents of a task for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for whole in batches:
            for batch in (whole.slice(at, _TILE) for at in range(0, whole.num_rows, _TILE)):
                found = _tile(batch, number, matrix, owner, corpus, k)
                held = _top(found if held is None else pa.concat_tables([held, found]), k)
        if held is not None:
            yield from held.combine_chunks().to_batches()

    return run


def _tile(batch: pa.RecordBatch, number: dict[bytes, int], matrix: np.ndarray, owner: np.ndarray, corpus: Corpus, k: int) -> pa.Table:
    """Scores above 0 of a tile of documents that may be among the best ``k`` of a query, ties included."""
    column, row, impact = [], [], []
    for nth, text in enumerate(batch["text"]):
        words = terms(text.as_py())
        known = np.fromiter((i for i in map(number.get, words) if i is not None), np.int64)
        which, tf = np.unique(known, return_counts=True)
        column.append(which)
        row.append(np.full(len(which), nth))
        impact.append(_impacts(tf, len(words), corpus))
    column, row, impact = map(np.concatenate, (column, row, impact))
    # Only terms that occur in the tile take part.
    used, column = np.unique(column, return_inverse=True)
    about = np.zeros((len(used), batch.num_rows))
    about[column, row] = impact
    queries = int(owner.max(initial=-1)) + 1
    step = max(1, _CELLS // max(1, len(used)))
    scores = np.zeros((queries, batch.num_rows), np.int64)
    for at in range(0, len(owner), step):
        np.add.at(scores, owner[at:at + step], (matrix[at:at + step, used] @ about).astype(np.int64))
    least = np.partition(scores, -k, axis=1)[:, -k] if batch.num_rows > k else np.zeros(queries, np.int64)
    query, place = np.nonzero((scores > 0) & (scores >= least[:, None]))
    return pa.table({"query": query, "id": batch["id"].take(pa.array(place)), "score": scores[query, place]})


def _top(found: pa.Table, k: int) -> pa.Table:
    """The first ``k`` rows of each query, highest score first, ties to the smaller id."""
    found = found.take(pc.sort_indices(found["id"], null_placement="at_start"))
    query, score = found["query"].to_numpy(), found["score"].to_numpy()
    order = np.lexsort((-score, query))
    query = query[order]
    nth = np.arange(len(query)) - np.searchsorted(query, query)
    return found.take(pa.array(order[nth < k]))
