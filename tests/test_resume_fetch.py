"""Going on with a stopped fetch, with a made-up service that knows what it was asked."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import fetch
from marquee.plans.fetch import ATTEMPTS, read_attempts, resume_fetch
from marquee.sources.web import Reply

NOW = datetime(2025, 1, 1)
GOOD = '{"id": 1}'
#: Films 1 to 40 answer; 41 fails always, 42 is unknown, 43 has no credits, 44 answers nothing now.
FILMS = 44


def service(broken=None):
    def make():
        def send(endpoint, film_id, attempt, context):
            if film_id == broken:
                raise RuntimeError("the job is stopped here")
            if film_id == 44:
                return None
            if film_id == 41:
                return Reply(503, None, "Service Unavailable")
            if film_id == 42 or (film_id == 43 and endpoint == "credits"):
                return Reply(404, '{"status_code": 34}')
            return Reply(200, GOOD)
        return send
    return make


def landed(spark, path):
    """Attempts made before the stop: (request, endpoint, attempt, status, body)."""
    rows = [(1, "details", 1, 200, GOOD), (1, "credits", 1, 200, GOOD), (2, "details", 1, 200, GOOD), (3, "details", 1, 500, None),
            (3, "details", 2, 500, None), (4, "details", 1, 200, GOOD), (4, "credits", 1, None, None), (5, "details", 1, 404, None),
            (6, "details", 1, 500, None), (6, "details", 2, 500, None), (6, "details", 3, 500, None), (6, "details", 4, 500, None),
            (7, "details", 1, 200, "[]"), (41, "details", 1, 500, None), (41, "details", 3, 500, None)]
    spark.createDataFrame([(100 + i, r, r, e, a, s, None, NOW, NOW, 5, b, False) for i, (r, e, a, s, b) in enumerate(rows)],
                          ATTEMPTS).coalesce(1).write.parquet(path)
    return rows


def run(spark, path, broken=None):
    requests = spark.createDataFrame([(i, i) for i in range(1, FILMS + 1)], "request_id long, film_id long")
    return resume_fetch(requests, path, service(broken), round_requests=10, pause=0.0, sleep=lambda s: None).collect()


def test_only_what_is_missing_is_fetched_and_kept(spark, tmp_path):
    path = str(tmp_path / "attempts")
    before = landed(spark, path)
    with pytest.raises(Exception, match="the job is stopped here"):
        run(spark, path, broken=30)
    kept = {r.response_id for r in read_attempts(spark.range(0), path).collect()}
    rows = run(spark, path)
    assert kept <= {r.response_id for r in rows} and len({r.response_id for r in rows}) == len(rows)
    new = {(r.request_id, r.endpoint, r.attempt): r for r in rows if r.resumed}
    assert len(new) == len(rows) - len(before) and not new.keys() & {b[:3] for b in before}
    assert {k for k in new if k[0] in (1, 2, 3, 4, 5, 6, 7)} == {
        (2, "credits", 1), (3, "details", 3), (3, "credits", 1), (4, "credits", 2), (7, "details", 2), (7, "credits", 1)}
    # Two attempts were made, so two are left, after the highest one.
    assert {k for k in new if k[0] > 40} == {(41, "details", 4), (41, "details", 5), (42, "details", 1), (43, "details", 1), (43, "credits", 1)}
    assert all((i, e, 1) in new for i in range(8, 41) for e in ("details", "credits"))
    assert new[2, "credits", 1].body == GOOD
    assert sorted(run(spark, path)) == sorted(rows)


def test_a_finished_run_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "attempts")
    spark.createDataFrame([], ATTEMPTS).write.parquet(path)
    none = spark.createDataFrame([], schemas.FETCH_REQUESTS)
    assert resume_fetch(none, path, service()).collect() == []


def test_a_round_reads_only_its_own_requests(spark, tmp_path, monkeypatch):
    path, read = str(tmp_path / "attempts"), []
    spark.createDataFrame([], ATTEMPTS).write.parquet(path)

    def recorded(part, *args, **fetching):
        read.append({r[0] for r in part.select(F.input_file_name()).distinct().collect()})
        return real(part, *args, **fetching)

    real = fetch.fetch_documents
    monkeypatch.setattr(fetch, "fetch_documents", recorded)
    rows = run(spark, path)
    assert {r.request_id for r in rows} == set(range(1, FILMS))
    assert len(read) == 5 and sum(map(len, read)) == len(set().union(*read))
