"""Job: refresh the catalogue from landed responses or from a raw film table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.operators import catalogue as cat
from marquee.operators import cleaning, gaps, history
from marquee.plans.extract import run_extract
from marquee.session import save
from marquee.sources import versioned


def _catalogue(spark: SparkSession, catalogue_path: str) -> DataFrame:
    """The current catalogue: the newest committed version of a versioned
    table, or a plain Parquet table (the starting state)."""
    current = versioned.read_current(spark, catalogue_path)
    if current is not None:
        return current
    return spark.read.schema(schemas.FILM_CATALOGUE).parquet(catalogue_path)


def merge_into_catalogue(spark: SparkSession, clean: DataFrame, catalogue_path: str, out_root: str) -> DataFrame:
    """Merge clean films into the catalogue and commit the result as a new
    version under ``out_root``; returns the committed version as read back."""
    merged = cat.upsert_catalogue(_catalogue(spark, catalogue_path), clean)
    path = versioned.write_version(merged, out_root)
    return spark.read.parquet(path)


def upsert_from_raw(spark: SparkSession, raw_path: str, catalogue_path: str, out_root: str) -> DataFrame:
    """Clean a raw film table (Parquet, declared schema) and merge it into the catalogue.

    The merge reads the clean films twice, so they are written first and cleaned only once.
    """
    raw = spark.read.schema(schemas.FILM_RAW).parquet(raw_path)
    return merge_into_catalogue(spark, save(cleaning.clean_films(raw), "clean-films"), catalogue_path, out_root)


def refresh_from_fetches(spark: SparkSession, requests_path: str, responses_path: str,
                         catalogue_path: str, work_root: str, out_root: str) -> DataFrame:
    """Daily refresh: landed responses to raw rows (written), cleaned (written),
    then merged into the catalogue as a new committed version."""
    raw_path = os.path.join(work_root, "raw_films")
    clean_path = os.path.join(work_root, "clean_films")
    run_extract(spark, requests_path, responses_path, raw_path,
                os.path.join(work_root, "quarantine"), os.path.join(work_root, "outcomes"))
    raw = spark.read.parquet(raw_path)
    cleaning.clean_films(raw, keys=cleaning.EXTRACT_KEYS).write.mode("overwrite").parquet(clean_path)
    return merge_into_catalogue(spark, spark.read.parquet(clean_path), catalogue_path, out_root)


def apply_refreshes(catalogue: DataFrame, refreshes: DataFrame, out_root: str) -> DataFrame:
    """Write the catalogue after all refreshes and what each of them changed; returns the changes."""
    spark = catalogue.sparkSession
    versioned.write_version(history.latest_catalogue(catalogue, refreshes), os.path.join(out_root, "catalogue"))
    return spark.read.parquet(versioned.write_version(
        history.catalogue_changes(catalogue, refreshes), os.path.join(out_root, "changes")))


def fill_catalogue_gaps(spark: SparkSession, catalogue_path: str, responses_path: str, out_root: str) -> DataFrame:
    """Fill the catalogue's missing values from landed documents and commit it as a new version.

    ``catalogue_path`` may be ``out_root`` itself, whose newest version is then replaced.
    """
    responses = spark.read.schema(schemas.API_RESPONSES).parquet(responses_path)
    return spark.read.parquet(versioned.write_version(gaps.fill_gaps(_catalogue(spark, catalogue_path), responses), out_root))
