"""The fetch operator with a fake transport and clock, and plan shapes."""

import os

import pyarrow as pa

from marquee.operators import cleaning, ranking
from marquee.sources import web
from marquee.sources.tables import read_table
from marquee.sources.web import Reply, fetch_documents


def _requests(spark):
    return spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40)], "request_id long, film_id long")


def fake_transport():
    # Made-up service: film 10 fails every attempt, film 20 is missing, film 30
    # succeeds after two failures, film 40 has details but no credits.
    calls = {}

    def send(endpoint, film_id, attempt, context):
        calls[(endpoint, film_id)] = calls.get((endpoint, film_id), 0) + 1
        if film_id == 10:
            return Reply(503, None, "Service Unavailable")
        if film_id == 20:
            return Reply(404, '{"status_code": 34}')
        if film_id == 30 and attempt <= 2:
            return Reply(None, None, "timeout")
        if film_id == 40 and endpoint == "credits":
            return Reply(404, '{"status_code": 34}')
        return Reply(200, '{"id": %d, "cast": [], "crew": []}' % film_id)

    return send


def test_retries_waits_and_404(spark):
    out = fetch_documents(_requests(spark), fake_transport, partitions=2, pause=0.0,
                          sleep=lambda s: None).collect()
    by = {}
    for r in out:
        by.setdefault((r.film_id, r.endpoint), []).append(r)
    failing = sorted(by[(10, "details")], key=lambda r: r.attempt)
    assert [r.attempt for r in failing] == [1, 2, 3, 4]
    assert [r.wait_s for r in failing] == [0.0, 1.0, 2.0, 4.0]
    assert (10, "credits") not in by
    assert [r.status_code for r in by[(20, "details")]] == [404] and (20, "credits") not in by
    assert [r.status_code for r in sorted(by[(30, "details")], key=lambda r: r.attempt)] == [None, None, 200]
    assert [r.status_code for r in by[(40, "credits")]] == [404]
    assert len({r.response_id for r in out}) == len(out)


def test_films_are_handed_over_many_at_once():
    films = pa.RecordBatch.from_pydict({"request_id": list(range(1, 3001)), "film_id": [40] * 3000})
    handed = list(web._fetch_partition(iter([films]), fake_transport, [], 3, 1.0, 2.0, 0.0, lambda s: None, lambda: 1.5))
    assert sum(b.num_rows for b in handed) == 6000 and len(handed) < 30
    assert handed[0].to_pylist()[0]["fetched_at"].isoformat() == "1970-01-01T00:00:01.500000"


def test_top_n_is_a_partial_top_k(spark, data_root):
    df = ranking.ranking(read_table(spark, os.path.join(data_root, "sf0.001"), "film_catalogue"), "highest_roi")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_first_row_per_id_limits_before_the_shuffle(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "film_raw")
    plan = cleaning.first_copy_per_film(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_cleaning_runs_without_python_workers(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "film_raw")
    plan = cleaning.clean_films(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan
