"""Batch jobs that persist their outputs."""

import os

from compare import diff
from marquee import queries
from marquee.operators import cleaning
from marquee.operators import responses as R
from marquee.plans.clean import run_clean
from marquee.plans.extract import run_extract
from marquee.plans.reports import run_all_reports
from marquee.sources.tables import read_table, table_path


def _same(a, b):
    return diff(a.collect(), a.columns, b.collect(), b.columns)


def test_clean_job_writes_table_and_audit(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    audit = run_clean(spark, table_path(base, "film_raw"), str(tmp_path / "clean"), str(tmp_path / "audit"))
    raw = read_table(spark, base, "film_raw")
    assert _same(audit, cleaning.cleaning_audit(raw)) is None
    assert _same(spark.read.parquet(str(tmp_path / "clean")), cleaning.clean_films(raw)) is None


def test_extract_job_writes_raw_quarantine_and_counts(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    counts = run_extract(spark, table_path(base, "fetch_requests"), table_path(base, "api_responses"),
                         str(tmp_path / "raw"), str(tmp_path / "bad"), str(tmp_path / "counts"))
    req, resp = read_table(spark, base, "fetch_requests"), read_table(spark, base, "api_responses")
    assert _same(counts, R.extract_outcomes(req, resp)) is None
    assert _same(spark.read.parquet(str(tmp_path / "raw")), R.extract_films(req, resp)) is None
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert "body" in bad.columns and bad.count() == R.invalid_documents(resp).count()


def test_run_all_reports_manifest(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    manifest = {r.output: r for r in run_all_reports(
        spark, table_path(base, "fetch_requests"), table_path(base, "api_responses"), str(tmp_path / "out"),
        queries.PRESET_ACTOR, queries.PRESET_DIRECTOR).collect()}
    assert len(manifest) == 16 and all(r.status == "ok" for r in manifest.values())
    raw = R.extract_films(read_table(spark, base, "fetch_requests"), read_table(spark, base, "api_responses"))
    assert manifest["raw_films"].rows == raw.count()
    assert manifest["clean_films"].rows == cleaning.clean_films(raw, keys=cleaning.EXTRACT_KEYS).count()
    assert manifest["all_rankings"].rows <= 120 and manifest["popularity_trend"].rows in (0, 100)
