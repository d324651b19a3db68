"""Named catalogue queries: each takes a session and the folder holding the
film tables and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in ``marquee.operators``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import charts, cleaning, ranking, reports, search
from marquee.sources.tables import read_table

# Actor and director of the two preset searches on this catalogue.
PRESET_ACTOR = "Teodor Vashkenri"
PRESET_DIRECTOR = "Marisol Quenvar"


def _catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_catalogue")


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_raw")


# Rankings -----------------------------------------------------------------

def rank_films(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.rank_films(_catalogue(spark, base_dir))


def highest_revenue(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "highest_revenue")


def lowest_revenue(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "lowest_revenue")


def highest_budget(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "highest_budget")


def lowest_budget(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "lowest_budget")


def highest_profit(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "highest_profit")


def lowest_profit(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "lowest_profit")


def highest_roi(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "highest_roi")


def lowest_roi(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "lowest_roi")


def most_voted(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "most_voted")


def highest_rated(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "highest_rated")


def lowest_rated(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "lowest_rated")


def most_popular(spark, base_dir):
    return ranking.ranking(_catalogue(spark, base_dir), "most_popular")


def all_rankings(spark, base_dir):
    return ranking.all_rankings(_catalogue(spark, base_dir))


def profit_roi(spark, base_dir):
    from pyspark.sql import functions as F
    from marquee.functions.metrics import franchise_type
    films = ranking.with_metrics(_catalogue(spark, base_dir))
    return films.select("id", "profit_musd", "roi_percent", franchise_type().alias("type"))


# Searches -----------------------------------------------------------------

def search_films(spark, base_dir):
    return search.search_films(_catalogue(spark, base_dir))


def search_genres_cast(spark, base_dir):
    return search.search_genres_cast(_catalogue(spark, base_dir), PRESET_ACTOR)


def search_cast_director(spark, base_dir):
    return search.search_cast_director(_catalogue(spark, base_dir), PRESET_ACTOR, PRESET_DIRECTOR)


def search_ranked_by_roi(spark, base_dir):
    return search.search_ranked_by_roi(_catalogue(spark, base_dir))


# Grouped reports ------------------------------------------------------------

def franchise_vs_standalone(spark, base_dir):
    return reports.franchise_vs_standalone(_catalogue(spark, base_dir))


def approx_franchise_roi_median(spark, base_dir):
    return reports.approx_franchise_roi_median(_catalogue(spark, base_dir))


def top_franchises(spark, base_dir):
    return reports.top_franchises(_catalogue(spark, base_dir))


def top_directors(spark, base_dir):
    return reports.top_directors(_catalogue(spark, base_dir))


def top_actors(spark, base_dir):
    return reports.top_actors(_catalogue(spark, base_dir))


def top_companies(spark, base_dir):
    return reports.top_companies(_catalogue(spark, base_dir))


def country_revenue_report(spark, base_dir):
    return reports.country_revenue_report(_catalogue(spark, base_dir))


def top_films_per_genre(spark, base_dir):
    return reports.top_films_per_genre(_catalogue(spark, base_dir))


def yearly_trends(spark, base_dir):
    return reports.yearly_trends(_catalogue(spark, base_dir))


def genre_yearly_trends(spark, base_dir):
    return reports.genre_yearly_trends(_catalogue(spark, base_dir))


def franchise_yearly_trends(spark, base_dir):
    return reports.franchise_yearly_trends(_catalogue(spark, base_dir))


def language_report(spark, base_dir):
    return reports.language_report(_catalogue(spark, base_dir))


def summary_statistics(spark, base_dir):
    return reports.summary_statistics(_catalogue(spark, base_dir))


def roi_by_genre(spark, base_dir):
    return reports.roi_by_genre(_catalogue(spark, base_dir))


def popularity_trend(spark, base_dir):
    return reports.popularity_trend(_catalogue(spark, base_dir))


def approx_distinct_names(spark, base_dir):
    return reports.approx_distinct_names(_catalogue(spark, base_dir))


def actor_separation(spark, base_dir):
    from marquee.operators.separation import actor_separation as separation
    return separation(_catalogue(spark, base_dir))


def revenue_estimates(spark, base_dir):
    from marquee.operators.estimates import revenue_estimates as estimates
    return estimates(_catalogue(spark, base_dir))


# Chart datasets -------------------------------------------------------------

def revenue_vs_budget(spark, base_dir):
    return charts.revenue_vs_budget(_catalogue(spark, base_dir))


def popularity_vs_rating(spark, base_dir):
    return charts.popularity_vs_rating(_catalogue(spark, base_dir))


def notable_points(spark, base_dir):
    return charts.notable_points(_catalogue(spark, base_dir))


def franchise_metrics_long(spark, base_dir):
    return charts.franchise_metrics_long(_catalogue(spark, base_dir))


# Cleaning -------------------------------------------------------------------

def clean_films(spark, base_dir):
    """Write the clean film table and the audit counts, and return the table."""
    import os
    from marquee.plans.clean import run_clean
    from marquee.sources.tables import table_path
    root = _out(spark, "clean")
    clean_path = os.path.join(root, "clean_films")
    run_clean(spark, table_path(base_dir, "film_raw"), clean_path, os.path.join(root, "cleaning_audit"))
    return spark.read.schema(schemas.CLEAN_FILMS).parquet(clean_path)


def cleaning_audit(spark, base_dir):
    return cleaning.cleaning_audit(_raw(spark, base_dir))


def typed_raw_films(spark, base_dir):
    return cleaning.typed_raw_films(_raw(spark, base_dir))


def first_copy_per_film(spark, base_dir):
    return cleaning.first_copy_per_film(_raw(spark, base_dir))


def flatten_nested(spark, base_dir):
    return cleaning.flatten_nested(_raw(spark, base_dir))


# Landed responses -------------------------------------------------------------

def _requests(spark, base_dir):
    return read_table(spark, base_dir, "fetch_requests")


def _responses(spark, base_dir):
    return read_table(spark, base_dir, "api_responses")


def parse_details(spark, base_dir):
    from marquee.operators import responses
    return responses.parse_details(_responses(spark, base_dir))


def credit_summary(spark, base_dir):
    from marquee.operators import responses
    return responses.credit_summary(_responses(spark, base_dir))


def invalid_documents(spark, base_dir):
    """Write unusable responses with their bodies to a quarantine table, and list them."""
    from marquee.operators import responses
    bad = responses.invalid_documents(_responses(spark, base_dir))
    path = _out(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path).drop("body")


def fetch_attempt_report(spark, base_dir):
    from marquee.operators import responses
    return responses.fetch_attempt_report(_responses(spark, base_dir))


def extract_films(spark, base_dir):
    """Write the raw film table, the quarantine and the outcome counts, and return the raw table."""
    import os
    from marquee.plans.extract import run_extract
    from marquee.sources.tables import table_path
    root = _out(spark, "extract")
    raw_path = os.path.join(root, "raw_films")
    run_extract(spark, table_path(base_dir, "fetch_requests"), table_path(base_dir, "api_responses"), raw_path,
                os.path.join(root, "quarantine"), os.path.join(root, "outcomes"))
    return spark.read.parquet(raw_path)


def extract_outcomes(spark, base_dir):
    from marquee.operators import responses
    return responses.extract_outcomes(_requests(spark, base_dir), _responses(spark, base_dir))


def resume_extract(spark, base_dir):
    from marquee.operators import responses
    return responses.resume_extract(_requests(spark, base_dir), _responses(spark, base_dir))


def plan_next_run(spark, base_dir):
    from marquee.operators.next_run import plan_next_run as plan
    ids = [read_table(spark, base_dir, t).select(F.col("id").alias("film_id"))
           for t in ("film_catalogue", "film_raw", "film_refreshes")]
    known = reduce(DataFrame.union, ids, _requests(spark, base_dir).select("film_id"))
    return plan(known, _responses(spark, base_dir))


def run_durations(spark, base_dir):
    from marquee.operators import responses
    return responses.run_durations(_requests(spark, base_dir), _responses(spark, base_dir))


def sequel_performance(spark, base_dir):
    return reports.sequel_performance(_catalogue(spark, base_dir))


def film_history(spark, base_dir):
    from marquee.operators.history import film_history as history
    return history(_catalogue(spark, base_dir), read_table(spark, base_dir, "film_refreshes"))


def catalogue_changes(spark, base_dir):
    from marquee.plans.refresh import apply_refreshes
    return apply_refreshes(_catalogue(spark, base_dir), read_table(spark, base_dir, "film_refreshes"),
                           _out(spark, "refreshed"))


def popularity_movements(spark, base_dir):
    from marquee.operators.history import popularity_movements as movements
    return movements(_catalogue(spark, base_dir), read_table(spark, base_dir, "film_refreshes"))


def top_collections_by_roi(spark, base_dir):
    return reports.top_collections_by_roi(_catalogue(spark, base_dir))


def director_yearly_output(spark, base_dir):
    return reports.director_yearly_output(_catalogue(spark, base_dir))


# Jobs that persist their outputs ----------------------------------------------

def _out(spark, name):
    from marquee.session import fresh_path
    return fresh_path(spark, name)


def upsert_catalogue(spark, base_dir):
    from marquee.plans.refresh import upsert_from_raw
    from marquee.sources.tables import table_path
    return upsert_from_raw(spark, table_path(base_dir, "film_raw"), table_path(base_dir, "film_catalogue"),
                           _out(spark, "catalogue"))


def refresh_catalogue_from_fetches(spark, base_dir):
    from marquee.plans.refresh import refresh_from_fetches
    from marquee.sources.tables import table_path
    return refresh_from_fetches(spark, table_path(base_dir, "fetch_requests"), table_path(base_dir, "api_responses"),
                                table_path(base_dir, "film_catalogue"), _out(spark, "refresh"),
                                _out(spark, "catalogue"))


def fill_catalogue_gaps(spark, base_dir):
    from marquee.plans.refresh import fill_catalogue_gaps as fill
    from marquee.sources.tables import table_path
    return fill(spark, table_path(base_dir, "film_catalogue"), table_path(base_dir, "api_responses"),
                _out(spark, "catalogue"))


def run_all_reports(spark, base_dir):
    from marquee.plans.reports import run_all_reports as run
    from marquee.sources.tables import table_path
    return run(spark, table_path(base_dir, "fetch_requests"), table_path(base_dir, "api_responses"),
               _out(spark, "reports"), PRESET_ACTOR, PRESET_DIRECTOR)


def raw_csv_round_trip(spark, base_dir):
    from marquee.plans.round_trips import raw_csv_round_trip as trip
    return trip(spark, _raw(spark, base_dir), _out(spark, "raw_csv"))


def clean_csv_round_trip(spark, base_dir):
    from marquee.plans.round_trips import clean_csv_round_trip as trip
    return trip(spark, cleaning.clean_films(_raw(spark, base_dir)), _out(spark, "clean_csv"))


# Streaming jobs, run over everything landed so far ----------------------------

def _stream(spark, base_dir, table):
    from marquee.sources.tables import TABLE_SCHEMAS, table_path
    from marquee.streaming.common import read_stream
    return read_stream(spark, table_path(base_dir, table), TABLE_SCHEMAS[table])


def stream_extract_films(spark, base_dir):
    import os
    from marquee.streaming.common import run_to_end
    from marquee.streaming.extraction import raw_films_stream
    root = _out(spark, "stream_extract")
    raw_path = os.path.join(root, "raw_films")
    for query in raw_films_stream(_requests(spark, base_dir), _stream(spark, base_dir, "api_responses"),
                                  raw_path, os.path.join(root, "quarantine"), os.path.join(root, "_checkpoints")):
        run_to_end(query)
    from marquee.operators.responses import extract_films
    schema = extract_films(_requests(spark, base_dir), _responses(spark, base_dir)).schema
    return spark.read.schema(schema).parquet(raw_path)


def stream_extract_outcomes(spark, base_dir):
    import os
    from marquee.streaming.common import run_to_end
    from marquee.streaming.extraction import outcomes_stream, read_result
    root = _out(spark, "stream_outcomes")
    run_to_end(outcomes_stream(_requests(spark, base_dir), _stream(spark, base_dir, "api_responses"),
                               os.path.join(root, "requests"), os.path.join(root, "counts"),
                               os.path.join(root, "_checkpoint")))
    return read_result(spark, os.path.join(root, "counts"), extract_outcomes(spark, base_dir).schema)


def stream_fetch_attempt_report(spark, base_dir):
    import os
    from marquee.streaming.common import run_to_end
    from marquee.streaming.extraction import attempt_report_stream, read_result
    root = _out(spark, "stream_attempts")
    run_to_end(attempt_report_stream(_stream(spark, base_dir, "api_responses"), os.path.join(root, "report"),
                                     os.path.join(root, "_checkpoint")))
    return read_result(spark, os.path.join(root, "report"), fetch_attempt_report(spark, base_dir).schema)


def stream_clean_films(spark, base_dir):
    import os
    from marquee.streaming.common import run_to_end
    from marquee.streaming.films import clean_films_stream, clean_table
    root = _out(spark, "stream_clean")
    clean = clean_table(os.path.join(root, "clean_films"))
    run_to_end(clean_films_stream(_stream(spark, base_dir, "film_raw"), clean, os.path.join(root, "_checkpoint")))
    return clean.read(spark)


def stream_upsert_catalogue(spark, base_dir):
    import os
    from marquee.streaming.common import run_to_end
    from marquee.streaming.films import catalogue_table, upsert_catalogue_stream
    root = _out(spark, "stream_upsert")
    merged = catalogue_table(os.path.join(root, "catalogue"))
    run_to_end(upsert_catalogue_stream(_stream(spark, base_dir, "film_raw"), _catalogue(spark, base_dir), merged,
                                       os.path.join(root, "_checkpoint")))
    return merged.read(spark)
