import math
import os

import pyarrow.parquet as pq
import pytest

import brute
from marquee.operators import cleaning
from marquee.sources.tables import read_table


def _raw_rows(base):
    return pq.read_table(os.path.join(base, "film_raw.parquet")).to_pylist()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_clean_films_matches_row_by_row_rules(spark, data_root, which):
    base = os.path.join(data_root, which)
    expected, audit = brute.clean(_raw_rows(base))
    got = cleaning.clean_films(read_table(spark, base, "film_raw")).collect()
    assert len(got) == len(expected)
    for row in got:
        exp = expected[row["id"]]
        for col, val in row.asDict().items():
            assert _same(val, exp[col]), (row["id"], col, val, exp[col])
    got_audit = cleaning.cleaning_audit(read_table(spark, base, "film_raw")).collect()[0].asDict()
    assert got_audit == audit


def test_clean_columns_and_types(spark, data_root):
    df = cleaning.clean_films(read_table(spark, os.path.join(data_root, "sf0.001"), "film_raw"))
    from marquee.schemas import CLEAN_FILMS
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == \
        [(f.name, f.dataType.simpleString()) for f in CLEAN_FILMS]


def test_first_copy_does_not_depend_on_partitioning(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "film_raw")
    a = sorted(cleaning.first_copy_per_film(raw).collect())
    b = sorted(cleaning.first_copy_per_film(raw.repartition(7)).collect())
    assert a == b
