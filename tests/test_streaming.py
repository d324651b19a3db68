"""Streaming jobs over files arriving out of order, with copies and a restart."""

import os
import random

import pyarrow.parquet as pq
import pytest

from compare import diff
from marquee import schemas
from marquee.operators import cleaning
from marquee.operators import catalogue as cat
from marquee.operators import responses as R
from marquee.sources import versioned
from marquee.sources.tables import read_table
from marquee.streaming.common import read_stream, run_to_end
from marquee.streaming.extraction import attempt_report_stream, outcomes_stream, raw_films_stream
from marquee.streaming.films import catalogue_table, clean_films_stream, clean_table, upsert_catalogue_stream


def _split(src, dest, parts, seed, order_col=None):
    """Write ``src`` as ``parts`` files in a shuffled order of rows."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    os.makedirs(dest, exist_ok=True)
    step = max(1, len(idx) // parts + 1)
    for i in range(parts):
        chunk = idx[i * step:(i + 1) * step]
        if chunk:
            pq.write_table(table.take(chunk), os.path.join(dest, f"part-{i:03d}.parquet"))


def _stage(src, dest, first):
    files = sorted(os.listdir(src))
    os.makedirs(dest, exist_ok=True)
    for f in files[:first] if first else files:
        if not os.path.exists(os.path.join(dest, f)):
            os.link(os.path.join(src, f), os.path.join(dest, f))


def _same(a, b):
    return diff(a.collect(), a.columns, b.collect(), b.columns)


def _forget_last_commit(checkpoint):
    """Leave a checkpoint as if the job had stopped right before it noted its last batch as done."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _run_in_two_parts(tmp_path, start):
    """Run a job over half of the files, stop it within its last batch, then run it over all files."""
    landing = str(tmp_path / "landing")
    _stage(str(tmp_path / "all"), landing, 2)
    for checkpoint, query in start(landing):
        run_to_end(query)
        _forget_last_commit(checkpoint)
    _stage(str(tmp_path / "all"), landing, None)
    for _, query in start(landing):
        run_to_end(query)


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def test_clean_stream_out_of_order(spark, base, tmp_path):
    _split(os.path.join(base, "film_raw.parquet"), str(tmp_path / "all"), 4, seed=3)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "clean")

    def start(landing):
        raw = read_stream(spark, landing, schemas.FILM_RAW, max_files_per_trigger=1)
        return [(ck, clean_films_stream(raw, clean_table(out), ck))]

    _run_in_two_parts(tmp_path, start)
    expected = cleaning.clean_films(read_table(spark, base, "film_raw"))
    assert _same(clean_table(out).read(spark), expected) is None


def test_upsert_stream_equals_batch_merge(spark, base, tmp_path):
    _split(os.path.join(base, "film_raw.parquet"), str(tmp_path / "all"), 4, seed=5)
    catalogue = read_table(spark, base, "film_catalogue")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "cat")

    def start(landing):
        raw = read_stream(spark, landing, schemas.FILM_RAW, max_files_per_trigger=1)
        return [(ck, upsert_catalogue_stream(raw, catalogue, catalogue_table(out), ck))]

    _run_in_two_parts(tmp_path, start)
    expected = cat.upsert_catalogue(catalogue, cleaning.clean_films(read_table(spark, base, "film_raw")))
    assert _same(catalogue_table(out).read(spark), expected) is None


def test_response_streams_with_copies_out_of_order(spark, base, tmp_path):
    _split(os.path.join(base, "api_responses.parquet"), str(tmp_path / "all"), 4, seed=11)
    requests = read_table(spark, base, "fetch_requests")
    responses = read_table(spark, base, "api_responses")
    path = {name: str(tmp_path / name) for name in ("raw", "bad", "ck1", "state", "counts", "ck2", "report", "ck3")}

    def start(landing):
        def stream():
            return read_stream(spark, landing, schemas.API_RESPONSES, max_files_per_trigger=1)

        raw, bad = raw_films_stream(requests, stream(), path["raw"], path["bad"], path["ck1"])
        yield os.path.join(path["ck1"], "raw"), raw
        yield os.path.join(path["ck1"], "quarantine"), bad
        yield path["ck2"], outcomes_stream(requests, stream(), path["state"], path["counts"], path["ck2"])
        yield path["ck3"], attempt_report_stream(stream(), path["report"], path["ck3"])

    _run_in_two_parts(tmp_path, start)
    raw = spark.read.parquet(path["raw"])
    assert _same(raw, R.extract_films(requests, responses)) is None
    bad = spark.read.parquet(path["bad"]).drop("body")
    assert _same(bad, R.invalid_documents(responses).drop("body")) is None
    assert _same(versioned.read_current(spark, path["counts"]), R.extract_outcomes(requests, responses)) is None
    assert _same(versioned.read_current(spark, path["report"]), R.fetch_attempt_report(responses)) is None


def test_a_request_with_two_found_attempts_is_emitted_once(spark, tmp_path):
    # Made-up attempts: details were found twice, credits once.
    rows = [(i, 1, 5, endpoint, i, 200, None, None, None, 3, '{"id": 5}') for i, endpoint in [(1, "details"), (2, "details"), (3, "credits")]]
    spark.createDataFrame(rows, schemas.API_RESPONSES).write.parquet(str(tmp_path / "landed"))
    requests = spark.createDataFrame([(1, 1, 1, 5, None)], schemas.FETCH_REQUESTS)
    stream = read_stream(spark, str(tmp_path / "landed"), schemas.API_RESPONSES)
    for q in raw_films_stream(requests, stream, str(tmp_path / "raw"), str(tmp_path / "bad"), str(tmp_path / "ck")):
        run_to_end(q)
    assert [r.request_id for r in spark.read.parquet(str(tmp_path / "raw")).collect()] == [1]
