"""Streams over tables stored either way, report runs with failures, and two catalogue reports."""

import os
import statistics

import pytest

from compare import diff
from marquee import queries
from marquee.operators import reports
from marquee.plans.reports import run_all_reports, run_catalogue_reports
from marquee.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def folders(spark, base, tmp_path_factory):
    """The same tables, each a folder of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("film_raw", "film_catalogue", "api_responses", "fetch_requests"):
        read_table(spark, base, name).repartition(3).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("name", ["clean_films", "extract_films", "upsert_catalogue", "extract_outcomes",
                                  "fetch_attempt_report"])
def test_streams_read_files_and_folders(spark, base, folders, name):
    expected = getattr(queries, name)(spark, base)
    for tables in (base, folders):
        got = getattr(queries, f"stream_{name}")(spark, tables)
        assert diff(got.collect(), got.columns, expected.collect(), expected.columns) is None


def test_rerun_counts_no_earlier_results(spark, base, tmp_path):
    args = (table_path(base, "api_responses"), str(tmp_path / "out"), queries.PRESET_ACTOR, queries.PRESET_DIRECTOR)
    assert {r.status for r in run_all_reports(spark, table_path(base, "fetch_requests"), *args).collect()} == {"ok"}
    second = run_all_reports(spark, str(tmp_path / "missing"), *args).collect()
    assert len(second) == 16 and {r.status for r in second} == {"failed"}


def test_a_missing_column_fails_only_what_needs_it(spark, base, tmp_path):
    films = read_table(spark, base, "film_catalogue").drop("popularity")
    rows = run_catalogue_reports(films, str(tmp_path), queries.PRESET_ACTOR, queries.PRESET_DIRECTOR).collect()
    failed = {r.output for r in rows if r.status == "failed"}
    assert failed == {"all_rankings", "summary_statistics", "franchise_vs_standalone", "franchise_metrics_long",
                      "popularity_vs_rating", "popularity_trend", "notable_points"}
    assert all("popularity" in r.reason for r in rows if r.status == "failed")


def test_collections_and_directors(spark, base):
    films = read_table(spark, base, "film_catalogue").collect()
    roi, years = {}, {}
    for f in films:
        if f.belongs_to_collection is not None and f.revenue_musd is not None and (f.budget_musd or 0) > 0:
            roi.setdefault(f.belongs_to_collection, []).append((f.revenue_musd - f.budget_musd) / f.budget_musd * 100)
        for name in (f.director or "").split("|") if f.director is not None and f.release_date else []:
            years.setdefault((name.strip(), f.release_date.year), []).append(f.revenue_musd or 0)
    ranked = queries.top_collections_by_roi(spark, base).collect()
    assert {r.franchise: r.median_roi_percent for r in ranked} == pytest.approx(
        {k: statistics.median(v) for k, v in roi.items() if len(v) > 1})
    assert [r["rank"] for r in sorted(ranked, key=lambda r: -r.median_roi_percent)] == list(range(1, len(ranked) + 1))
    got = {(r.director, r.year): (r.movie_count, r.total_revenue_musd) for r in
           queries.director_yearly_output(spark, base).collect()}
    assert got.keys() == years.keys()
    assert all(got[k] == (len(v), pytest.approx(sum(v))) for k, v in years.items())


def test_names_without_characters_count_for_directors(spark):
    films = spark.createDataFrame([("A|", 1.0, 5.0)], "director string, revenue_musd double, vote_average double")
    assert {r.director for r in reports.top_directors(films).collect()} == {"A", ""}
