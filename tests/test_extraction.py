import json
import os

import pyarrow.parquet as pq
import pytest

from marquee.operators import responses as R
from marquee.sources.tables import read_table


def _rows(base, t):
    return pq.read_table(os.path.join(base, f"{t}.parquet")).to_pylist()


def _object(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _expected(base):
    seen, per = set(), {}
    for r in _rows(base, "api_responses"):
        if r["response_id"] in seen:
            continue
        seen.add(r["response_id"])
        per.setdefault((r["request_id"], r["endpoint"]), []).append(r)
    outcome, doc = {}, {}
    for key, rs in per.items():
        found = [(r["attempt"], _object(r["body"])) for r in rs if r["status_code"] == 200]
        found = [f for f in found if f[1] is not None]
        if found:
            outcome[key] = "found"
            doc[key] = max(found, key=lambda f: f[0])[1]
        elif any(r["status_code"] == 404 for r in rs):
            outcome[key] = "not_found"
        elif len({r["attempt"] for r in rs}) >= 4:
            outcome[key] = "failed"
        else:
            outcome[key] = "pending"
    films = {}
    for q in _rows(base, "fetch_requests"):
        rid = q["request_id"]
        d, c = outcome.get((rid, "details"), "pending"), outcome.get((rid, "credits"), "pending")
        if d == "found" and c in ("found", "not_found"):
            det = doc[(rid, "details")]
            cred = doc.get((rid, "credits")) or {}
            cast = [x.get("name") for x in (cred.get("cast") or [])[:5]]
            cast = [n for n in cast if n is not None] or None
            dirs = [x.get("name") for x in (cred.get("crew") or []) if x.get("job") == "Director"]
            dirs = [n for n in dirs if n is not None] or None
            films[rid] = {"id": det.get("id"), "title": det.get("title"), "budget": det.get("budget"),
                          "genres": [g.get("name") for g in det["genres"]] if det.get("genres") is not None else None,
                          "cast": cast, "director": dirs, "cast_size": len(cred.get("cast") or []),
                          "crew_size": len(cred.get("crew") or []), "run_id": q["run_id"]}
    return films


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_extract_films_matches_json_module(spark, data_root, which):
    base = os.path.join(data_root, which)
    expected = _expected(base)
    got = R.extract_films(read_table(spark, base, "fetch_requests"), read_table(spark, base, "api_responses"))
    rows = got.collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[r["request_id"]]
        actual = {"id": r["id"], "title": r["title"], "budget": r["budget"],
                  "genres": [g["name"] for g in r["genres"]] if r["genres"] is not None else None,
                  "cast": r["cast"], "director": r["director"], "cast_size": r["cast_size"],
                  "crew_size": r["crew_size"], "run_id": r["run_id"]}
        assert actual == e, r["request_id"]


def test_extracted_count_equals_outcomes(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    req, resp = read_table(spark, base, "fetch_requests"), read_table(spark, base, "api_responses")
    n = R.extract_films(req, resp).count()
    counts = {(r["outcome"]): r["requests"] for r in R.extract_outcomes(req, resp).groupBy("outcome").sum("requests")
              .withColumnRenamed("sum(requests)", "requests").collect()}
    assert counts["extracted"] == n
    assert sum(counts.values()) == req.count()


def test_invalid_bodies(spark):
    # Made-up response rows: good object, truncated, HTML, JSON null, a list, empty.
    bodies = ['{"id": 1, "title": "A"}', '{"id": 1, "tit', "<html>x</html>", "null", "[1]", "", None,
              '{"id": "not a number", "title": "B"}']
    rows = [(i, i, 7, "details", 1, 200, None, None, None, 5, b) for i, b in enumerate(bodies)]
    from marquee.schemas import API_RESPONSES
    df = spark.createDataFrame(rows, API_RESPONSES)
    bad = sorted(r["response_id"] for r in R.invalid_documents(df).collect())
    assert bad == [1, 2, 3, 4, 5, 6]
    parsed = {r["response_id"]: r for r in R.parse_details(df).collect()}
    assert sorted(parsed) == [0, 7]
    assert parsed[7]["id"] is None and parsed[7]["title"] == "B"


def test_only_whole_json_objects_and_fitting_values_count(spark):
    # Made-up bodies: text behind the object, single quotes, a spare brace, then values of other types.
    bodies = ['{"id":1} {"id":2}', '{"id":1} x }', "{'id':1}", '{"id":1}}', '{"id":1},{"id":2}',
              '{"id":1,"id":2}', ' {"title":5,"homepage":{"a":1},"popularity":"NaN","tagline":"t","budget":7,'
              '"genres":[{"id":1,"name":2},{"id":2,"name":"\\u00e9"}]} ']
    rows = [(i, i, 7, "details", 1, 200, None, None, None, 5, b) for i, b in enumerate(bodies)]
    from marquee.schemas import API_RESPONSES
    df = spark.createDataFrame(rows, API_RESPONSES)
    assert sorted(r["response_id"] for r in R.invalid_documents(df).collect()) == [0, 1, 2, 3, 4]
    parsed = {r["response_id"]: r for r in R.parse_details(df).collect()}
    assert sorted(parsed) == [5, 6] and parsed[5]["id"] == 2
    odd = parsed[6]
    assert (odd["title"], odd["homepage"], odd["popularity"], odd["tagline"], odd["budget"]) == (None, None, None, "t", 7)
    assert [tuple(g) for g in odd["genres"]] == [(1, None), (2, "\u00e9")]


def test_each_body_is_parsed_once_behind_the_validity_filter(spark, data_root):
    responses = read_table(spark, os.path.join(data_root, "odd"), "api_responses")
    plan = R.parse_details(responses)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2, plan
