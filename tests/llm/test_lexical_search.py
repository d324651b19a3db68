"""Ranked search against a plain scoring of every document, on rows made up for the test."""

import re
from collections import Counter
from math import floor, log

import numpy as np

from marquee.llm import lexical_search
from marquee.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, queries, k):
    found = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    found = [(i, c) for i, c in found if c]
    n, length = len(found), sum(c.total() for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    out = []
    for item, text in dict.fromkeys(queries):
        scores = []
        for i, held in found:
            longer = 75 + 25 * held.total() * n // length
            score = sum(floor(1000 * log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * held[t] // (1000 * held[t] + 12 * longer))
                        for t in TERM.findall((text or "").translate(UPPER)))
            scores += [(-score, i is not None, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, queries, k):
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, score int, query int")
    queries = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id string, text string, rank int")
    return sorted(map(tuple, rank_documents(docs.repartition(3), queries, k).collect()), key=str)


def test_ranking_equals_plain_scores(spark, monkeypatch):
    draw = np.random.default_rng(3)
    words = ["Ab", "cD-", "é", "x1", "日本", "rare", "_", "the", "É"]
    docs = [(i, " ".join(draw.choice(words, draw.integers(0, 30)))) for i in range(700)]
    # Ties, repeated rows, a null id, empty texts and a long one.
    docs += [(i, "the the é") for i in range(900, 960)] + [(900, "the the é"), (None, "the the é"), (-1, None), (-2, ""), (-3, "-- _"),
                                                           (-4, "the rare x1 " * 20_000)]
    queries = [("a", "the The, é"), ("b", "rare_x1 日本"), ("b", "ab"), ("b", "ab"), ("none", "unheard"), ("null", None), ("", " "),
               (None, "cd " * 500 + "rare")]
    expected = plain_ranking(docs, queries, 7)
    assert ranked(spark, docs, queries, 7) == expected
    # The same in blocks of two queries, and with weights dealt to several rows of the matrix.
    monkeypatch.setattr(lexical_search, "_BLOCK_QUERIES", 2)
    monkeypatch.setattr(lexical_search, "_MOST_WEIGHT", 20_000)
    assert ranked(spark, docs, queries, 7) == expected


def test_empty_tables(spark):
    assert ranked(spark, [], [("a", "the")], 3) == ranked(spark, [(1, "the")], [], 3) == ranked(spark, [(1, "")], [("a", "the")], 3) == []
