"""Approximate aggregates stay inside their stated error bounds."""

import math
import os

import pyarrow.parquet as pq

from marquee.functions.text import WHITESPACE
from marquee.operators import reports
from marquee.sources.tables import read_table


def _catalogue_rows(base):
    return pq.read_table(os.path.join(base, "film_catalogue.parquet")).to_pylist()


def test_distinct_names_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = {}
    for r in _catalogue_rows(base):
        for c in ("genres", "production_companies", "production_countries", "spoken_languages", "cast", "director"):
            if r[c] is not None:
                names = {n.strip(WHITESPACE) for n in r[c].split("|")} - {""}
                exact.setdefault(c, set()).update(names)
    got = {r.attribute: r.distinct_names for r in reports.approx_distinct_names(read_table(spark, base, "film_catalogue")).collect()}
    assert set(got) == set(exact)
    for c, names in exact.items():
        assert abs(got[c] - len(names)) <= 0.05 * len(names), c


def test_approx_median_within_rank_band(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    values = {}
    for r in _catalogue_rows(base):
        t = "Franchise" if r["belongs_to_collection"] is not None else "Standalone"
        b, v = r["budget_musd"], r["revenue_musd"]
        if b is not None and b > 0 and v is not None:
            values.setdefault(t, []).append((v - b) / b * 100)
    got = {r.type: r.roi_percent for r in reports.approx_franchise_roi_median(read_table(spark, base, "film_catalogue")).collect()}
    for t, vs in values.items():
        s = sorted(vs)
        k = len(s)
        lo, hi = s[max(1, math.floor(0.49 * k)) - 1], s[math.ceil(0.51 * k) - 1]
        assert round(lo, 2) - 0.01 <= got[t] <= round(hi, 2) + 0.01, t
