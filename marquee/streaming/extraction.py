"""Streaming extraction: raw film rows, outcome counts and attempt statistics
as landed responses arrive.

Attempts may arrive in any order, up to days late, and twice.  Copies are
dropped by ``response_id`` in state; results depend only on which attempts
exist, never on arrival order.  No watermark evicts state by default, since
any arrival order is allowed; pass one to bound state when arrival is known
to follow ``landed_at``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators import responses as R
from marquee.sources import versioned
from marquee.sources.keyed import KeyedTable
from marquee.streaming.common import start_batches


def _dedup(df: DataFrame, watermark: str | None, key: str = "response_id") -> DataFrame:
    if watermark:
        return df.withWatermark("landed_at", watermark).dropDuplicatesWithinWatermark([key])
    return df.dropDuplicates([key])


def raw_films_stream(requests: DataFrame, responses: DataFrame, raw_path: str, quarantine_path: str,
                     checkpoint_root: str, watermark: str | None = None,
                     available_now: bool = True) -> list[StreamingQuery]:
    """Append each raw film row once, when its request becomes final.

    A request is final when its details were found and its credits were found
    or not found.  The first such attempt to arrive counts for each endpoint, later
    ones are dropped, so an inner stream-stream join on ``request_id`` emits the pair
    exactly once.  The file sinks commit
    through their logs, so a restart neither loses nor repeats rows.  Bodies
    with status 200 that are not JSON objects go to the quarantine sink.
    """
    parsed = R.parse_bodies(responses)
    details = _dedup(parsed.where((F.col("endpoint") == R.DETAILS) & F.col("valid")), watermark, "request_id").select(
        "request_id", *[F.col("_details")[f.name].alias(f.name) for f in schemas.DETAILS.fields])
    credits = _dedup(parsed.where((F.col("endpoint") == R.CREDITS)
                                  & (F.col("valid") | (F.col("status_code") == 404))), watermark, "request_id")
    credit = F.when(F.col("valid"), R.credit_columns(F.col("_credits"))).otherwise(R._no_credits())
    credits = credits.select(F.col("request_id").alias("_rid"), credit.alias("_credit"))
    pairs = details.join(credits, F.col("request_id") == F.col("_rid"), "inner")
    rows = pairs.join(requests.select("request_id", "run_id", "position"), "request_id", "inner").select(
        "request_id", "run_id", "position", *[f.name for f in schemas.DETAILS.fields],
        F.col("_credit.cast").alias("cast"), F.col("_credit.cast_size").alias("cast_size"),
        F.col("_credit.director").alias("director"), F.col("_credit.crew_size").alias("crew_size"))
    bad = _dedup(parsed.where((F.col("status_code") == 200) & ~F.col("valid")), watermark).select(
        "response_id", "request_id", "film_id", "endpoint", "attempt", "fetched_at",
        F.coalesce(F.char_length("body"), F.lit(0)).cast("int").alias("body_chars"), "body")
    out = []
    for df, path, name in ((rows, raw_path, "raw"), (bad, quarantine_path, "quarantine")):
        w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
               .option("checkpointLocation", os.path.join(checkpoint_root, name)))
        w = w.trigger(availableNow=True) if available_now else w
        out.append(w.start())
    return out


_OUTCOMES = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("details_outcome", T.StringType()),
    T.StructField("credits_outcome", T.StringType()),
])


def outcomes_stream(requests: DataFrame, responses: DataFrame, state_root: str, counts_root: str,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running request counts per run and outcome.

    A streaming aggregate keyed by ``request_id`` keeps each request's flags
    in the checkpoint; every micro-batch merges the requests it changed into
    a per-request outcome table and recounts the runs from it.
    """
    parsed = R.parse_bodies(responses)
    outcomes = KeyedTable(state_root, _OUTCOMES, ["request_id"])
    state = parsed.groupBy("request_id").agg(*R._state_aggregates(with_payload=False))

    def handle(batch: DataFrame, batch_id: int) -> None:
        outcomes.merge(R.with_endpoint_outcomes(batch))
        versioned.write_version(R.outcomes_from_state(requests, outcomes.read(batch.sparkSession)), counts_root)

    return start_batches(state, "request_outcomes", checkpoint, "update", handle, available_now)


def attempt_report_stream(responses: DataFrame, out_root: str, checkpoint: str,
                          watermark: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Attempt, retry and latency statistics per endpoint and status, rewritten
    as a new version after every micro-batch; a copy landing later is not
    counted again."""
    attempts = _dedup(responses.select("response_id", "endpoint", "status_code", "attempt", "elapsed_ms",
                                       "landed_at"), watermark)
    report = attempts.groupBy("endpoint", "status_code").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("attempt") == 1).alias("first_attempts"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.max("elapsed_ms").cast("int").alias("max_elapsed_ms"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, out_root)

    return start_batches(report, "attempt_report", checkpoint, "complete", handle, available_now)


def read_result(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    df = versioned.read_current(spark, root)
    if df is None and schema is not None:
        return spark.createDataFrame([], schema)
    return df
