"""Job: clean the raw film table and record what cleaning changed."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.operators import cleaning


def run_clean(spark: SparkSession, raw_path: str, clean_path: str, audit_path: str,
              min_non_null: int = cleaning.MIN_NON_NULL) -> DataFrame:
    """Read the raw table (Parquet) with its declared schema, write the clean
    table and the audit counts, each replacing earlier output.

    The tagged first rows feed both outputs, so they are kept (memory, then
    disk) for the two writes instead of decoding the raw table twice; a lost
    executor only recomputes its partitions.  Returns the audit as read back.
    """
    raw = spark.read.schema(schemas.FILM_RAW).parquet(raw_path)
    tagged = cleaning.tag_first_rows(raw, min_non_null).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cleaning.clean_from_tagged(tagged).write.mode("overwrite").parquet(clean_path)
        cleaning.audit_from_tagged(raw, tagged).coalesce(1).write.mode("overwrite").parquet(audit_path)
    finally:
        tagged.unpersist()
    return spark.read.parquet(audit_path)
