"""Job: landed responses to the raw film table, quarantine and outcome counts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.operators import responses as R


def run_extract(spark: SparkSession, requests_path: str, responses_path: str, raw_path: str,
                quarantine_path: str, outcomes_path: str) -> DataFrame:
    """Write the raw film table, the quarantined 200 bodies that are not JSON
    objects (with their full body) and per-run outcome counts.

    Both inputs are read with declared schemas.  The per-request state (one
    aggregate over all attempts) feeds the raw table and the counts, so it is
    kept for both writes.  Returns the outcome counts as read back.
    """
    requests = spark.read.schema(schemas.FETCH_REQUESTS).parquet(requests_path)
    responses = spark.read.schema(schemas.API_RESPONSES).parquet(responses_path)
    state = R.request_state(responses, with_payload=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        R.raw_rows(requests, state).write.mode("overwrite").parquet(raw_path)
        R.invalid_documents(responses).write.mode("overwrite").parquet(quarantine_path)
        R.outcomes_from_state(requests, state).write.mode("overwrite").parquet(outcomes_path)
    finally:
        state.unpersist()
    return spark.read.parquet(outcomes_path)
