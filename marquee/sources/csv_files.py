"""CSV interchange for the raw and clean film tables.

Files are UTF-8 with a header.  Values keep commas, double quotes (doubled),
line breaks, tabs and surrounding spaces; reading parses multi-line records.
On reading, an empty cell or one of the usual missing-value markers is null.
A multi-line CSV file cannot be split, so each file is read by one task: use
Parquet between jobs and CSV for exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.text import join_names, split_literal

# Cell texts read as missing values (the common spreadsheet and pandas markers).
MISSING_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_WRITE = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "dateFormat": "yyyy-MM-dd", "lineSep": "\n"}
_READ = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def missing_to_null(c: Column) -> Column:
    return F.when(~c.isin(*MISSING_MARKERS) & (c != F.lit("")), c)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder, replacing what was there."""
    df.write.mode("overwrite").options(**_WRITE).csv(path)


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with ``schema``'s column names, every cell as text with
    missing markers turned into null."""
    df = spark.read.schema(_text_schema(schema)).options(**_READ).csv(path)
    return df.select(*[missing_to_null(F.col(f.name)).alias(f.name) for f in schema.fields])


def _typed(c: Column, t: T.DataType) -> Column:
    if isinstance(t, T.StringType):
        return c
    if isinstance(t, T.BooleanType):
        return F.when(F.lower(c) == "true", F.lit(True)).when(F.lower(c) == "false", F.lit(False))
    if isinstance(t, T.DateType):
        return F.try_to_date(c, "yyyy-MM-dd")
    return c.try_cast(t)


def write_raw_csv(raw: DataFrame, path: str) -> None:
    """Write the raw film table; nested values are already literal text."""
    write_csv(raw, path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw film table back with its declared schema."""
    text = read_text_csv(spark, path, schemas.FILM_RAW)
    return text.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schemas.FILM_RAW.fields])


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """Write the clean table in the flat layout: lists joined with a pipe, ISO dates."""
    flat = clean.withColumns({c: join_names(F.col(c)) for c in schemas.LIST_COLUMNS if c in clean.columns})
    write_csv(flat, path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the flat-layout CSV back into typed columns and lists."""
    text = read_text_csv(spark, path, schemas.CLEAN_FILMS)
    cols = []
    for f in schemas.CLEAN_FILMS.fields:
        c = F.col(f.name)
        cols.append((split_literal(c) if isinstance(f.dataType, T.ArrayType) else _typed(c, f.dataType)).alias(f.name))
    return text.select(*cols)
