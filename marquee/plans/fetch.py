"""Job: fetch what a stopped extraction run left open, and append it to the attempts it landed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators.responses import fetch_progress
from marquee.session import save
from marquee.sources.web import ROWS_PER_REQUEST, Transport, fetch_documents

#: Layout of the attempt table: landed responses, and whether a resumed run fetched them.
ATTEMPTS = T.StructType([*schemas.API_RESPONSES.fields, T.StructField("resumed", T.BooleanType(), True)])


def read_attempts(requests: DataFrame, path: str) -> DataFrame:
    return requests.sparkSession.read.schema(ATTEMPTS).parquet(path)


def resume_fetch(requests: DataFrame, attempts_path: str, make_transport: Callable[[], Transport],
                 context_columns: list[str] | tuple[str, ...] = (), round_requests: int = 50_000, **fetching) -> DataFrame:
    """Fetch every endpoint of ``requests`` that is still pending; returns all attempts.

    ``attempts_path`` is a Parquet table in the layout ``ATTEMPTS``, which only ever grows: each
    round of about ``round_requests`` requests is appended, bodies included, before the next one
    starts.  If the job is stopped, a further call reads from the table what is left, so finished
    endpoints are never asked for again and at most the round under way is lost.  A call that finds
    nothing to do adds nothing.  Run one call at a time.  ``context_columns`` and ``fetching``
    go to ``fetch_documents``.
    """
    attempts = read_attempts(requests, attempts_path)
    # New ids lie above all earlier ones, with room for all attempts of a request.
    highest = attempts.agg(F.max("response_id")).first()[0] or 0
    todo = fetch_progress(requests.select("request_id", "film_id", *context_columns), attempts.drop("resumed"))
    todo = save(todo.withColumn("first_id", highest + 1 + F.monotonically_increasing_id() * ROWS_PER_REQUEST), "requests-to-resume")
    rounds = -(-todo.count() // round_requests)
    if rounds > 1:
        # A folder for each round, so that no round reads the requests of the others.
        todo = todo.withColumn("fetch_round", F.pmod(F.xxhash64("request_id"), F.lit(rounds)))
        todo = save(todo.repartition("fetch_round"), "requests-by-round", "fetch_round")
    for nth in range(rounds):
        part = todo.where(F.col("fetch_round") == nth) if rounds > 1 else todo
        fetched = fetch_documents(part, make_transport, context_columns=context_columns, **fetching)
        fetched.withColumn("resumed", F.lit(True)).select(*ATTEMPTS.names).write.mode("append").parquet(attempts_path)
    return read_attempts(requests, attempts_path)
