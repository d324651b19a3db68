"""The duplicate removers against brute force, on small texts made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marquee.llm.embedding_dedup import embedding_components
from marquee.llm.neighbours import nearest_neighbours
from marquee.llm.queries import repeated_bytes_removed
from marquee.llm.repeats import Windows, keyed, merge_spans, repeated_spans
from marquee.llm.simhash_dedup import simhash_components
from marquee.llm.substring_dedup import remove_repeated_words
from marquee.llm.suffix_dedup import remove_repeated_bytes
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(30)]
    shared = [[draw.choice(words) for _ in range(120)] for _ in range(5)]
    out = [(0, None), (1, ""), (2, " \t\n"), (3, "a " * 150), (4, "é" * 90)]
    for i in range(5, 90):
        at = draw.randrange(100)
        own = [draw.choice(words) for _ in range(draw.randrange(40))]
        out.append((i, " ".join(own) + "\n " + "  ".join(draw.choice(shared)[at:at + draw.randrange(60)]) + "\té"))
    return out + [(i + 100, out[i][1]) for i in range(30)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"id": F.lit("x"), "key": F.lit(None).cast("int"), "spans": F.lit(1)}).repartition(3)


def covered(sequences, size, later_only):
    seen, cover = defaultdict(list), defaultdict(set)
    for i in sorted(sequences):
        for at in range(len(sequences[i]) - size + 1):
            seen[tuple(sequences[i][at:at + size])].append((i, at))
    for places in seen.values():
        for i, at in places[1:] if later_only else places if len(places) > 1 else []:
            cover[i].update(range(at, at + size))
    return cover


def test_repeated_words(docs, rows):
    words = {i: (t or "").split() for i, t in rows}
    cover = covered(words, 12, False)
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in remove_repeated_words(docs, size=12, prefix=4).collect()}
    assert got == {i: (" ".join(x for at, x in enumerate(w) if at not in cover[i]), len(w), len(cover[i]))
                   for i, w in words.items()}


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_bytes(docs, rows, keep_first):
    texts = {i: (t or "").encode() for i, t in rows}
    cover = covered(texts, 40, keep_first)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(
        docs, size=40, keep_first=keep_first, whole_characters=False).collect()}
    assert got == {i: bytes(x for at, x in enumerate(t) if at not in cover[i]) for i, t in texts.items()}


def test_repeated_bytes_are_gone_from_the_text_returned(spark, tmp_path):
    shared = "".join(map(str, range(200)))
    # "é" and "ĩ" end with the same byte, which goes with the repeated string.
    texts = {1: f"first é{shared} end", 2: f"ĩ{shared}", 3: "alone é", 4: None}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.text, r.n_removed, r.kept_sha256) for r in repeated_bytes_removed(spark, str(tmp_path)).collect()}
    left = {1: (b"first \xc3 end", 491), 2: (b"\xc4", 491), 3: ("alone é".encode(), 0), 4: (b"", 0)}
    assert got == {i: (kept.decode(errors="replace"), n, sha256(kept).hexdigest()) for i, (kept, n) in left.items()}


@pytest.mark.parametrize("later_only", [True, False])
@pytest.mark.parametrize("windows", [Windows(12, 4, True), Windows(40, 10, False)])
def test_frequent_groups_are_counted_alike(docs, windows, later_only):
    found = [{r.key: tuple(x.tolist() for x in merge_spans([s.asDict() for s in r.spans])) for r in repeated_spans(
        keyed(docs, "doc_id", "text"), windows, later_only, group_rows=n).collect()} for n in (1, 4000)]
    assert found[0] == found[1] and found[0]


def test_lines_repeated_within_texts_stay_few_rows(spark):
    texts = {i: f"{i} " * i + "the same line again\n" * 300 for i in range(6)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    for later_only in (True, False):
        cover = covered({i: t.encode() for i, t in texts.items()}, 40, later_only)
        got = repeated_spans(keyed(docs, "doc_id", "text"), Windows(40, 10, False), later_only, group_rows=50)
        keys = {r.key: r.id for r in keyed(docs, "doc_id", "text").collect()}
        spans = {keys[r.key]: merge_spans([s.asDict() for s in r.spans]) for r in got.collect()}
        assert {i: {at for a, b in zip(*s) for at in range(a, b)} for i, s in spans.items()} == {i: c for i, c in cover.items() if c}


def test_equal_rows_are_no_copies_of_each_other(spark):
    twice = spark.createDataFrame([(1, "b" * 10 + "c" * 90), (1, "b" * 10 + "c" * 90)], "doc_id long, text string")
    assert {r.n_removed for r in remove_repeated_bytes(twice, size=100).collect()} == {0}


def groups(ids, links):
    component = {i: i for i in ids}
    while True:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
        if component == before:
            return component


def test_simhash_groups(spark):
    draw = random.Random(5)
    texts = [None, "", "one", "One two", " ".join(f"v{i}" for i in range(80))]
    texts += [" ".join(f"v{i}" if draw.random() > 0.02 else "x" for i in range(80)) for _ in range(40)]

    def fingerprint(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
    expected = groups(range(len(marks)), links)
    got = simhash_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {
        i: (marks[i], expected[i]) for i in expected}
    assert len(set(expected.values())) < len(marks) - 5


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(300, 16))
    rows[100:140] = rows[100] + 0.2 * draw.normal(size=(40, 16))
    rows[200:205] = rows[200]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    df = spark.createDataFrame([*enumerate(rows.tolist()), *odd], "vec_id long, embedding array<double>")
    return rows, df.withColumn("id", F.lit("clash"))


def test_embedding_groups(vectors):
    rows, df = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    expected = groups(range(300), list(zip(*np.nonzero(linked)))) | {i: i for i in range(900, 905)}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_components(df).collect()}
    assert got == {i: (int(linked[i].sum()) if i < 300 else 0, c, c == i) for i, c in expected.items()}


def test_nearest_neighbours_are_exact(vectors):
    rows, df = vectors
    got = defaultdict(list)
    for r in nearest_neighbours(df, F.col("id") % 20 == 0, k=7, window=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    for query in range(0, 300, 20):
        scores = (rows * rows[query]).sum(axis=1)
        assert got[query] == [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
    assert len(got) == 15


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert [df.count() for df in (remove_repeated_words(docs), remove_repeated_bytes(docs), simhash_components(docs),
                                  embedding_components(vectors), nearest_neighbours(vectors, F.lit(True)))] == [0] * 5
