"""Job: the whole batch run, from landed responses to every report."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.operators import catalogue as cat
from marquee.operators import charts, cleaning, ranking, reports, search
from marquee.plans.extract import run_extract
from marquee.sources import versioned

MANIFEST = T.StructType([
    T.StructField("output", T.StringType(), False), T.StructField("rows", T.LongType(), True),
    T.StructField("status", T.StringType(), False), T.StructField("reason", T.StringType(), True),
    T.StructField("path", T.StringType(), True),
])


def report_builders(actor: str, director: str, n: int) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Every report and chart dataset computed from the catalogue layout."""
    return {
        "summary_statistics": reports.summary_statistics,
        "all_rankings": lambda df: ranking.all_rankings(df, n),
        "search_genres_cast": lambda df: search.search_genres_cast(df, actor),
        "search_cast_director": lambda df: search.search_cast_director(df, actor, director),
        "franchise_vs_standalone": reports.franchise_vs_standalone,
        "top_franchises": lambda df: reports.top_franchises(df, n),
        "top_directors": lambda df: reports.top_directors(df, n),
        "revenue_vs_budget": charts.revenue_vs_budget,
        "popularity_vs_rating": charts.popularity_vs_rating,
        "notable_points": charts.notable_points,
        "roi_by_genre": reports.roi_by_genre,
        "yearly_trends": reports.yearly_trends,
        "popularity_trend": reports.popularity_trend,
        "franchise_metrics_long": charts.franchise_metrics_long,
    }


def run_all_reports(spark: SparkSession, requests_path: str, responses_path: str, out_dir: str,
                    actor: str, director: str, n: int = ranking.TOP_N, concurrency: int = 4) -> DataFrame:
    """Landed responses to raw table, clean table and every report.

    See ``Run`` for where results go.  Returns output, rows and status of each.
    """
    run = Run(spark, out_dir)
    raw_path = run.path("raw_films")

    def raw_films() -> None:
        run_extract(spark, requests_path, responses_path, raw_path, run.path("_quarantine"), run.path("_outcomes"))

    run.record("raw_films", raw_films)
    run.write("clean_films", lambda: cleaning.clean_films(spark.read.parquet(raw_path), keys=cleaning.EXTRACT_KEYS),
              needs="raw_films")
    run.write_reports(lambda: cat.to_catalogue_layout(spark.read.parquet(run.path("clean_films"))),
                      actor, director, n, concurrency, needs="clean_films")
    return run.manifest().select("output", "rows", "status")


def run_catalogue_reports(films: DataFrame, out_dir: str, actor: str, director: str,
                          n: int = ranking.TOP_N, concurrency: int = 4) -> DataFrame:
    """Every report on ``films`` in the catalogue layout: output, status, rows and reason of failure."""
    run = Run(films.sparkSession, out_dir)
    run.write_reports(lambda: films, actor, director, n, concurrency)
    return run.manifest().select("output", "status", "rows", "reason")


class Run:
    """One run of report outputs, each written to its own folder below a new folder of this run.

    Results of earlier runs are never read or counted.  A failing output is noted with the reason
    and stops only the outputs built on it.  The manifest is the newest version of the table
    ``_manifest`` in ``out_dir``, and names the path of every result.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        self.folder = os.path.join(out_dir, f"run-{uuid.uuid4().hex[:12]}")
        self.rows: dict[str, tuple] = {}
        self.lock = threading.Lock()

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def record(self, name: str, produce: Callable[[], None], needs: str | None = None) -> None:
        """Run ``produce``, which writes to ``path(name)``, unless the output it ``needs`` has failed."""
        if needs and self.rows[needs][2] != "ok":
            row = (name, None, "failed", f"needs {needs}, which failed", None)
        else:
            try:
                produce()
                row = (name, self.spark.read.parquet(self.path(name)).count(), "ok", None, self.path(name))
            except Exception as error:
                row = (name, None, "failed", str(error).split("\n")[0][:500] or type(error).__name__, None)
        with self.lock:
            self.rows[name] = row

    def write(self, name: str, build: Callable[[], DataFrame], needs: str | None = None) -> None:
        self.record(name, lambda: build().write.parquet(self.path(name)), needs)

    def write_reports(self, films: Callable[[], DataFrame], actor: str, director: str, n: int,
                      concurrency: int, needs: str | None = None) -> None:
        """All reports are independent jobs; up to ``concurrency`` of them share the executors."""
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for name, build in report_builders(actor, director, n).items():
                pool.submit(self.write, name, lambda b=build: b(films()), needs)

    def manifest(self) -> DataFrame:
        written = self.spark.createDataFrame(list(self.rows.values()), MANIFEST).coalesce(1)
        path = versioned.write_version(written, os.path.join(self.out_dir, "_manifest"))
        return self.spark.read.parquet(path).orderBy("output")
