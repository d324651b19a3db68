"""Tables merged by key: what a merge changes, rewrites and removes."""

import os
import random

import pytest

from marquee.sources.keyed import KeyedTable


@pytest.fixture
def table(spark, tmp_path):
    schema = spark.createDataFrame([], "k long, name string, v int").schema
    return lambda **options: KeyedTable(str(tmp_path / "table"), schema, ["k", "name"], **options)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k int, name string, v int")


def test_merges_equal_a_dictionary(spark, table):
    kept, expected, rng = table(buckets=5), {}, random.Random(2)
    assert not kept.exists(spark) and kept.read(spark).collect() == []
    for _ in range(6):
        keys = {(rng.choice([None, *range(12)]), rng.choice([None, "", "a"])) for _ in range(8)}
        rows = [(*key, rng.randrange(100)) for key in keys if rng.random() < 0.7]
        for _ in range(2):  # a replayed merge changes nothing
            kept.merge(_rows(spark, rows), touched=_rows(spark, [(*key, None) for key in keys]))
        expected = {k: v for k, v in expected.items() if k not in keys} | {(k, name): v for k, name, v in rows}
        got = table().read(spark).collect()
        assert len(got) == len(expected) and {(r.k, r.name): r.v for r in got} == expected


def test_one_key_rewrites_one_bucket(spark, table):
    kept = table(buckets=7)
    kept.merge(_rows(spark, [(i, "a", i) for i in range(100)]))
    before = kept.folders(spark)
    kept.merge(_rows(spark, [(3, "a", -3)]))
    after = kept.folders(spark)
    assert len(after) == 7 and sum(before[b] != after[b] for b in before) == 1
    kept.merge(_rows(spark, []))
    assert kept.folders(spark) == after


def test_only_own_replaced_buckets_are_removed(spark, table):
    earlier, later = table(buckets=1, keep=1), table(keep=1)
    earlier.merge(_rows(spark, [(1, "a", 0)]))
    first = os.path.join(earlier.root, earlier.folders(spark)[0])
    written = []
    for v in range(4):
        later.merge(_rows(spark, [(1, "a", v)]))
        written.append(os.path.join(later.root, later.folders(spark)[0]))
    assert os.path.exists(first)
    assert [os.path.exists(path) for path in written] == [False, False, True, True]
    assert [r.v for r in table().read(spark).collect()] == [3]


def test_a_merge_that_fails_leaves_the_table_as_it_was(spark, table):
    kept = table()
    kept.merge(_rows(spark, [(1, "a", 1)]))
    with pytest.raises(Exception):
        kept.merge(_rows(spark, [(1, "a", 2)]).selectExpr("k", "name", "v div (v - 2) as v"))
    assert [r.v for r in table().read(spark).collect()] == [1]
