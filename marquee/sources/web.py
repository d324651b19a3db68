"""Fetching film documents from the catalogue web service.

``fetch_documents`` enriches a table of requests with the details and
credits documents of each film.  Requests are spread over partitions and
every partition runs its share in a Python worker (``mapInArrow``), one HTTP
exchange at a time, with:

* four attempts per endpoint at most, waiting 1, 2 and 4 seconds between them;
* 404 as a result (not retried);
* a 200 whose body is not a JSON object counted as a failed attempt;
* credits requested only after the details were found;
* a pause after each film (skipped after a details 404), multiplied by the
  number of partitions so the whole job keeps the configured rate.

The output has the layout of landed responses (one row per attempt), so it
can be appended to ``api_responses`` and processed by the extraction jobs.
Spark may rerun a task, which repeats its requests: land the output once
before reusing it.  The transport is injectable: tests pass a fake one, and
the HTTP transport takes its credentials from the caller.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import blake2b

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee import schemas

DETAILS, CREDITS = "details", "credits"

# Retry policy and pacing: 3 retries after 1 s, doubling; 10 s timeout; 0.25 s per film.
RETRIES = 3
FIRST_WAIT_S = 1.0
BACKOFF = 2.0
TIMEOUT_S = 10.0
PAUSE_S = 0.25


@dataclass(frozen=True)
class Reply:
    """What one HTTP attempt returned; ``status`` is None when no response came."""
    status: int | None
    body: str | None
    error: str | None = None


# A transport sends one attempt: (endpoint, film_id, attempt, row context) -> Reply.  None means that
# there is nothing to be had for this endpoint now; no attempt is recorded and it stays pending.
Transport = Callable[[str, int, int, dict], Reply | None]


def http_transport(base_url: str, api_key: str, timeout_s: float = TIMEOUT_S) -> Transport:
    """Transport for ``{base_url}/movie/{id}`` and ``{base_url}/movie/{id}/credits``.

    Error texts name the failure only, never the URL, which carries the key.
    """
    import urllib.error
    import urllib.parse
    import urllib.request

    def send(endpoint: str, film_id: int, attempt: int, context: dict) -> Reply:
        path = f"/movie/{int(film_id)}" + ("/credits" if endpoint == CREDITS else "")
        url = base_url.rstrip("/") + path + "?" + urllib.parse.urlencode({"api_key": api_key})
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return Reply(resp.status, resp.read().decode("utf-8", errors="replace"))
        except urllib.error.HTTPError as e:
            return Reply(e.code, None, e.reason if isinstance(e.reason, str) else type(e).__name__)
        except Exception as e:  # timeouts, resets, DNS failures: no response
            return Reply(None, None, type(e).__name__)

    return send


def _is_object(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body), dict)
    except (TypeError, ValueError):
        return False


# Optional columns of requests of which some attempts were made before.
PROGRESS = ("details_next", "details_left", "details_found", "credits_next", "credits_left", "first_id")
# The most rows that one request can add.
ROWS_PER_REQUEST = 2 * (RETRIES + 1)

OUTPUT = T.StructType([f for f in schemas.API_RESPONSES.fields] + [T.StructField("wait_s", T.DoubleType(), True)])
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
                "timestamp_ntz": pa.timestamp("us")}
# Films read at once, and attempts handed over at once: a batch for each film costs more than the film.
_FILMS, _ATTEMPTS = 500, 500


def _new_id(request_id: int, endpoint: str, attempt: int, sent: float) -> int:
    """An id of 2^62 or more, above those landed before, that no other attempt or later fetch gets."""
    mark = blake2b(f"{request_id}/{endpoint}/{attempt}/{sent!r}".encode(), digest_size=8).digest()
    return int.from_bytes(mark, "big") >> 2 | 1 << 62


def _utc(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc).replace(tzinfo=None)


def _fetch_film(row: dict, send: Transport, context_columns: list[str], retries: int, first_wait: float, multiplier: float,
                pause: float, sleep: Callable[[float], None], clock: Callable[[], float]) -> list[dict]:
    """One request's attempts, as rows of the output."""
    out = []
    context = {c: row[c] for c in context_columns}
    found_details, missing = bool(row.get("details_found", False)), False
    for endpoint in (DETAILS, CREDITS):
        if endpoint == CREDITS and not found_details:
            break
        first, left = row.get(f"{endpoint}_next", 1), row.get(f"{endpoint}_left", retries + 1)
        wait = 0.0
        for attempt in range(first, first + left):
            sent = clock()
            reply = send(endpoint, row["film_id"], attempt, context)
            if reply is None:
                break
            done = clock()
            ok = reply.status == 200 and _is_object(reply.body)
            new_id = row["first_id"] + len(out) if "first_id" in row else _new_id(row["request_id"], endpoint, attempt, sent)
            out.append({
                "response_id": new_id, "request_id": row["request_id"], "film_id": row["film_id"],
                "endpoint": endpoint, "attempt": attempt, "status_code": reply.status, "error": reply.error,
                "fetched_at": _utc(sent), "landed_at": _utc(done),
                "elapsed_ms": int(round((done - sent) * 1000)), "body": reply.body, "wait_s": wait,
            })
            if endpoint == DETAILS:
                found_details, missing = ok, reply.status == 404
            if ok or reply.status == 404:
                break
            if attempt < first + left - 1:
                wait = first_wait * multiplier ** (attempt - 1)
                sleep(wait)
    if not missing:
        sleep(pause)
    return out


def _fetch_partition(batches: Iterator[pa.RecordBatch], make_transport: Callable[[], Transport], *fetching) -> Iterator[pa.RecordBatch]:
    send = make_transport()
    layout = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in OUTPUT.fields])
    out = []
    for whole in batches:
        for batch in (whole.slice(at, _FILMS) for at in range(0, whole.num_rows, _FILMS)):
            for row in batch.to_pylist():
                out += _fetch_film(row, send, *fetching)
                if len(out) >= _ATTEMPTS:
                    yield pa.RecordBatch.from_pylist(out, layout)
                    out = []
    yield pa.RecordBatch.from_pylist(out, layout)


def fetch_documents(requests: DataFrame, make_transport: Callable[[], Transport], partitions: int | None = None,
                    context_columns: list[str] | tuple[str, ...] = (), retries: int = RETRIES,
                    first_wait: float = FIRST_WAIT_S, multiplier: float = BACKOFF, pause: float = PAUSE_S,
                    sleep: Callable[[float], None] = time.sleep,
                    clock: Callable[[], float] = time.time) -> DataFrame:
    """Fetch the details and credits of every request (columns ``request_id``
    and ``film_id``), one output row per attempt with its wait before retrying.

    ``make_transport`` is called once per partition on the executor.
    ``context_columns`` are handed to the transport with each attempt.

    With the columns in ``PROGRESS``, fetching goes on where it stopped: ``details_next`` and
    ``credits_next`` are the attempts to begin with, ``details_left`` and ``credits_left`` how many
    may follow (0 if the endpoint is finished), ``details_found`` lets credits be fetched at once, and
    new rows take their ids from ``first_id`` on.
    """
    # Ship this module's worker code by value, so executors need only pyarrow.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    p = partitions or requests.sparkSession.sparkContext.defaultParallelism
    progress = [c for c in PROGRESS if c in requests.columns]
    spread = requests.select("request_id", "film_id", *progress, *context_columns).repartition(p, "request_id")
    cols = list(context_columns)
    per_partition_pause = pause * p

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fetch_partition(batches, make_transport, cols, retries, first_wait, multiplier,
                                per_partition_pause, sleep, clock)

    return spread.mapInArrow(run, OUTPUT)
