"""Reading the film tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee import schemas

# Declared schemas of the four film tables, by table name.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "fetch_requests": schemas.FETCH_REQUESTS,
    "api_responses": schemas.API_RESPONSES,
    "film_raw": schemas.FILM_RAW,
    "film_catalogue": schemas.FILM_CATALOGUE,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
