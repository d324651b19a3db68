"""Jobs: export the raw and clean film tables as CSV and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import csv_files


def raw_csv_round_trip(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    csv_files.write_raw_csv(raw, path)
    return csv_files.read_raw_csv(spark, path)


def clean_csv_round_trip(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    csv_files.write_clean_csv(clean, path)
    return csv_files.read_clean_csv(spark, path)
