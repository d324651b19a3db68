"""Landed web-service responses: validity, parsing, outcomes and the raw table.

``api_responses`` holds one row per HTTP attempt, and an attempt may land
twice as an identical row.  Everything per request is computed with one
aggregate keyed by ``request_id`` whose functions (OR, MAX, bit OR, max_by)
give the same answer when a copy is seen twice, so copies need no separate
de-duplication shuffle.  Per-attempt outputs de-duplicate on ``response_id``
after filtering, so only the rows they keep move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas

DETAILS = "details"
CREDITS = "credits"
ENDPOINTS = (DETAILS, CREDITS)

# Attempts per endpoint: the first try and three retries.
MAX_ATTEMPTS = 4

# Endpoint outcomes, and request outcomes of an extraction run.
FOUND, NOT_FOUND, FAILED, PENDING = "found", "not_found", "failed", "pending"
EXTRACTED = "extracted"

# Number of billed cast names kept per film, and the crew job of directors.
TOP_CAST = 5
DIRECTOR_JOB = "Director"

# Strict JSON: a body is accepted only if a standard JSON parser accepts it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
_ENCLOSED = T.StructType([
    T.StructField("v", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
    T.StructField("end", T.BooleanType()),
])


def _is_object(body: Column) -> Column:
    """Whether ``body`` is one JSON object and nothing else.

    The parser stops at the end of the first value, so the body is put into a list that
    more text follows: anything behind the object breaks the list or lengthens it.
    """
    enclosed = F.from_json(F.concat(F.lit('{"v":['), body, F.lit('],"end":true}')), _ENCLOSED, _STRICT)
    whole = F.exists(F.array(enclosed), lambda p: p["end"] & (F.size(p["v"]) == 1) & F.get(p["v"], 0).isNotNull())
    return F.coalesce(whole, F.lit(False))


def _untyped_text(t: T.DataType) -> T.DataType:
    """``t`` with variants for text, which keep what type a JSON value had."""
    if isinstance(t, T.StringType):
        return T.VariantType()
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_untyped_text(t.elementType))
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped_text(f.dataType)) for f in t.fields])
    return t


def _typed_text(value: Column, t: T.DataType) -> Column:
    """A value read with ``_untyped_text(t)`` as type ``t``; text is null where JSON had no string."""
    if isinstance(t, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if isinstance(t, T.ArrayType):
        return F.transform(value, lambda x: _typed_text(x, t.elementType))
    if isinstance(t, T.StructType):
        fields = [_typed_text(value[f.name], f.dataType).alias(f.name) for f in t.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``valid``, and ``_details`` or ``_credits`` by endpoint, which only valid rows may use.

    ``valid`` is true for status 200 with a body that is one JSON object.  It does not read the
    typed columns, so a filter on it never repeats their parsing.  Fields that are absent or do
    not fit their declared type are null.
    """
    out = responses.withColumn("valid", F.coalesce(F.col("status_code") == 200, F.lit(False)) & _is_object(F.col("body")))
    for name, endpoint, schema in (("_details", DETAILS, schemas.DETAILS), ("_credits", CREDITS, schemas.CREDITS)):
        read = F.from_json("body", _untyped_text(schema), _STRICT)
        out = out.withColumn(name, F.when((F.col("status_code") == 200) & (F.col("endpoint") == endpoint), read))
        out = out.withColumn(name, _typed_text(F.col(name), schema))
    return out


def _details_struct(c: Column) -> Column:
    return F.struct(*[c[f.name].alias(f.name) for f in schemas.DETAILS.fields])


def credit_columns(doc: Column) -> Column:
    """Credit summary of a credits document: first five billed names, director
    names (job exactly 'Director', in order, duplicates kept), full sizes.
    Null names are skipped and empty name lists are null."""
    cast = F.filter(F.transform(F.slice(F.coalesce(doc["cast"], F.array()), 1, TOP_CAST), lambda x: x["name"]),
                    lambda n: n.isNotNull())
    directors = F.filter(
        F.transform(F.filter(F.coalesce(doc["crew"], F.array()), lambda x: x["job"] == F.lit(DIRECTOR_JOB)),
                    lambda x: x["name"]),
        lambda n: n.isNotNull())
    return F.struct(
        F.when(F.size(cast) > 0, cast).alias("cast"),
        F.coalesce(F.size(doc["cast"]), F.lit(0)).cast("int").alias("cast_size"),
        F.when(F.size(directors) > 0, directors).alias("director"),
        F.coalesce(F.size(doc["crew"]), F.lit(0)).cast("int").alias("crew_size"),
    )


# The credit summary of credits that were not found: no names and sizes of 0.
def _no_credits() -> Column:
    return F.struct(F.lit(None).cast("array<string>").alias("cast"), F.lit(0).alias("cast_size"),
                    F.lit(None).cast("array<string>").alias("director"), F.lit(0).alias("crew_size"))


def distinct_attempts(df: DataFrame) -> DataFrame:
    """One row per response_id (copies of a landed attempt are identical)."""
    return df.dropDuplicates(["response_id"])


def invalid_documents(responses: DataFrame) -> DataFrame:
    """Attempts with status 200 whose body is not a JSON object, once each."""
    bad = parse_bodies(responses).where((F.col("status_code") == 200) & ~F.col("valid"))
    return distinct_attempts(bad.select(
        "response_id", "request_id", "film_id", "endpoint", "attempt", "fetched_at",
        F.coalesce(F.char_length("body"), F.lit(0)).cast("int").alias("body_chars"), "body",
    ))


def parse_details(responses: DataFrame) -> DataFrame:
    """Typed details columns of every found details response, once each."""
    found = parse_bodies(responses).where(F.col("valid") & (F.col("endpoint") == DETAILS))
    cols = [F.col("_details")[f.name].alias(f.name) for f in schemas.DETAILS.fields]
    return distinct_attempts(found.select("response_id", "request_id", "fetched_at", *cols))


def credit_summary(responses: DataFrame) -> DataFrame:
    """Credit summary of every found credits response, once each."""
    found = parse_bodies(responses).where(F.col("valid") & (F.col("endpoint") == CREDITS))
    summary = found.select("response_id", "film_id", credit_columns(F.col("_credits")).alias("_s"))
    return distinct_attempts(summary.select("response_id", "film_id", "_s.*"))


def fetch_attempt_report(responses: DataFrame) -> DataFrame:
    """Per endpoint and status: attempts, first tries, retries and latency."""
    attempts = distinct_attempts(responses.select("response_id", "endpoint", "status_code", "attempt", "elapsed_ms"))
    return attempts.groupBy("endpoint", "status_code").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("attempt") == 1).alias("first_attempts"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.max("elapsed_ms").cast("int").alias("max_elapsed_ms"),
    )


def _state_aggregates(with_payload: bool) -> list[Column]:
    aggs: list[Column] = []
    for e in ENDPOINTS:
        mine = F.col("endpoint") == e
        aggs += [
            F.bool_or(mine & F.col("valid")).alias(f"{e}_found"),
            F.bool_or(mine & (F.col("status_code") == 404)).alias(f"{e}_404"),
            F.bit_or(F.when(mine, F.expr("shiftleft(1, attempt)"))).alias(f"{e}_mask"),
            F.max(F.when(mine, F.col("attempt"))).alias(f"{e}_max_attempt"),
        ]
    if with_payload:
        aggs += [
            F.max_by(_details_struct(F.col("_details")),
                     F.when((F.col("endpoint") == DETAILS) & F.col("valid"), F.col("attempt"))).alias("details_doc"),
            F.max_by(credit_columns(F.col("_credits")),
                     F.when((F.col("endpoint") == CREDITS) & F.col("valid"), F.col("attempt"))).alias("credits_doc"),
        ]
    return aggs


def request_state(responses: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per request_id with the outcome of each endpoint.

    An endpoint is found if an attempt has status 200 and a JSON-object body;
    else not found if an attempt has status 404; else failed if four attempts
    exist; else pending.  With ``with_payload`` the highest found details
    document and credit summary come along (max_by over the attempt number).
    """
    parsed = parse_bodies(responses)
    state = parsed.groupBy("request_id").agg(*_state_aggregates(with_payload))
    return with_endpoint_outcomes(state)


def with_endpoint_outcomes(state: DataFrame) -> DataFrame:
    """Add ``details_outcome`` and ``credits_outcome`` to per-request flags."""
    outcomes = {}
    for e in ENDPOINTS:
        tried = F.coalesce(F.bit_count(F.col(f"{e}_mask")), F.lit(0))
        outcomes[f"{e}_outcome"] = (
            F.when(F.col(f"{e}_found"), F.lit(FOUND))
             .when(F.col(f"{e}_404"), F.lit(NOT_FOUND))
             .when(tried >= MAX_ATTEMPTS, F.lit(FAILED))
             .otherwise(F.lit(PENDING)))
    return state.withColumns(outcomes)


def request_outcome(details: Column, credits: Column) -> Column:
    """Outcome of a request from its endpoint outcomes (null means no responses)."""
    d = F.coalesce(details, F.lit(PENDING))
    c = F.coalesce(credits, F.lit(PENDING))
    return (F.when(d == NOT_FOUND, F.lit(NOT_FOUND))
             .when((d == FAILED) | ((d == FOUND) & (c == FAILED)), F.lit(FAILED))
             .when((d == PENDING) | ((d == FOUND) & (c == PENDING)), F.lit(PENDING))
             .otherwise(F.lit(EXTRACTED)))


def raw_rows(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Raw film rows of requests whose details were found and whose credits
    were found or not found, from a per-request state with payloads."""
    done = state.where((F.col("details_outcome") == FOUND)
                       & F.col("credits_outcome").isin(FOUND, NOT_FOUND))
    credit = F.when(F.col("credits_outcome") == FOUND, F.col("credits_doc")).otherwise(_no_credits())
    rows = done.select("request_id", "details_doc", credit.alias("_credit"))
    joined = requests.select("request_id", "run_id", "position").join(rows, "request_id", "inner")
    return joined.select(
        "request_id", "run_id", "position",
        *[F.col("details_doc")[f.name].alias(f.name) for f in schemas.DETAILS.fields],
        F.col("_credit.cast").alias("cast"), F.col("_credit.cast_size").alias("cast_size"),
        F.col("_credit.director").alias("director"), F.col("_credit.crew_size").alias("crew_size"),
    )


def extract_films(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The raw film table: one row per request whose film was found and whose
    credits did not fail; repeated film ids give repeated rows."""
    return raw_rows(requests, request_state(responses, with_payload=True))


def extract_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests of each extraction run by outcome."""
    return outcomes_from_state(requests, request_state(responses))


def outcomes_from_state(requests: DataFrame, state: DataFrame) -> DataFrame:
    per_request = requests.select("request_id", "run_id").join(
        state.select("request_id", "details_outcome", "credits_outcome"), "request_id", "left")
    outcome = request_outcome(F.col("details_outcome"), F.col("credits_outcome"))
    return per_request.groupBy("run_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("requests"))


def run_durations(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: first request, last landed response, the time between, and the share spent waiting.

    Attempt n > 1 waited 2^(n-2) seconds.  Responses are summed up per request before they
    meet the runs.  Runs without responses have null times and no waits; the share is null
    unless time passed.
    """
    attempts = distinct_attempts(responses.select("response_id", "request_id", "attempt", "landed_at"))
    waited = F.when(F.col("attempt") > 1, F.pow(F.lit(2.0), F.col("attempt") - 2)).otherwise(0.0)
    landed = attempts.groupBy("request_id").agg(F.max("landed_at").alias("landed_at"), F.sum(waited).alias("waited"))
    runs = requests.select("request_id", "run_id", "requested_at").join(landed, "request_id", "left").groupBy("run_id").agg(
        F.min("requested_at").alias("started_at"), F.max("landed_at").alias("last_landed_at"),
        F.coalesce(F.sum("waited"), F.lit(0.0)).alias("retry_wait_seconds"))
    wall = F.expr("timestampdiff(MICROSECOND, started_at, last_landed_at)") / 1e6
    share = F.when(F.col("wall_seconds") > 0, F.col("retry_wait_seconds") / F.col("wall_seconds"))
    return runs.withColumn("wall_seconds", wall).select(
        "run_id", "started_at", "last_landed_at", "wall_seconds", "retry_wait_seconds", share.alias("retry_wait_share"))


def resume_extract(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Endpoints still to fetch, with the attempt number a restart continues at."""
    return resume_from_state(requests, request_state(responses))


def fetch_progress(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests with an endpoint still to fetch, and where each of their endpoints goes on.

    Adds to ``requests``, for details and credits, the next attempt number and how many attempts are
    left (0 if the endpoint is finished), and whether details were found.  Credits that wait for
    details to be found have attempts left, too.
    """
    state = requests.join(request_state(responses), "request_id", "left")
    out = state.withColumn("details_found", F.coalesce("details_found", F.lit(False)))
    for e in ENDPOINTS:
        pending = F.coalesce(f"{e}_outcome", F.lit(PENDING)) == PENDING
        tried = F.coalesce(F.bit_count(f"{e}_mask"), F.lit(0))
        out = out.withColumn(f"{e}_next", F.coalesce(f"{e}_max_attempt", F.lit(0)) + 1) \
            .withColumn(f"{e}_left", F.when(pending, MAX_ATTEMPTS - tried).otherwise(0))
    todo = (F.col("details_left") > 0) | (F.col("details_found") & (F.col("credits_left") > 0))
    return out.where(todo).select(*requests.columns, "details_found", *[f"{e}_{c}" for e in ENDPOINTS for c in ("next", "left")])


def resume_from_state(requests: DataFrame, state: DataFrame) -> DataFrame:
    joined = requests.select("request_id", "run_id", "position", "film_id").join(state, "request_id", "left")
    d = F.coalesce(F.col("details_outcome"), F.lit(PENDING))
    c = F.coalesce(F.col("credits_outcome"), F.lit(PENDING))
    todo = F.when(d == PENDING, F.lit(DETAILS)).when((d == FOUND) & (c == PENDING), F.lit(CREDITS))
    made = F.when(todo == DETAILS, F.col("details_max_attempt")).otherwise(F.col("credits_max_attempt"))
    listed = joined.select("request_id", todo.alias("endpoint"), "run_id", "position", "film_id",
                           F.coalesce(made, F.lit(0)).cast("int").alias("attempts_made"))
    return listed.where(F.col("endpoint").isNotNull()).withColumn(
        "next_attempt", (F.col("attempts_made") + 1).cast("int"))
