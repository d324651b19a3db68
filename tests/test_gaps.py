"""Filled catalogue values against a plain walk through each film's documents, latest first."""

import json
import os
from collections import defaultdict

import pytest

from marquee import schemas
from marquee.plans.refresh import fill_catalogue_gaps
from marquee.sources.tables import read_table, table_path

COLUMNS = ["runtime", "budget_musd", "revenue_musd", "popularity", "vote_count", "poster_path", "cast", "director"]


def _number(value, kind):
    fits = isinstance(value, kind) and not isinstance(value, bool)
    return value if fits else None


def _values(endpoint, doc):
    """A document's values of ``COLUMNS``, each with the size that goes with it."""
    if endpoint == "credits":
        cast, crew = doc.get("cast") or [], doc.get("crew") or []
        names = [p["name"] for p in cast[:5] if p.get("name") is not None]
        directors = [p["name"] for p in crew if p.get("job") == "Director" and p.get("name") is not None]
        return {"cast": ("|".join(names) or None, len(cast)), "director": ("|".join(directors) or None, len(crew))}
    out = {c: _number(doc.get(c), (int, float)) for c in ("popularity", "vote_count")}
    out["runtime"] = _number(doc.get("runtime"), int) or None
    for c in ("budget", "revenue"):
        amount = _number(doc.get(c), int)
        out[f"{c}_musd"] = amount / 1e6 if amount else None
    out["poster_path"] = doc.get("poster_path") if isinstance(doc.get("poster_path"), str) else None
    return {c: (v, None) for c, v in out.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_values_come_from_the_latest_document_that_has_one(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    films = {r.id: r for r in read_table(spark, base, "film_catalogue").collect()}
    documents = defaultdict(dict)
    for r in read_table(spark, base, "api_responses").where("status_code = 200").collect():
        try:
            doc = json.loads(r.body or "")
        except ValueError:
            continue
        if isinstance(doc, dict):
            documents[r.film_id][(r.fetched_at, r.response_id)] = _values(r.endpoint, doc)
    out, responses = str(tmp_path / "catalogue"), table_path(base, "api_responses")
    got = fill_catalogue_gaps(spark, table_path(base, "film_catalogue"), responses, out).collect()
    assert len(got) == len(films)
    filled = 0
    for r in got:
        old = films[r.id]
        latest = [documents[r.id][key] for key in sorted(documents[r.id], reverse=True)]
        for c in COLUMNS:
            value, size = next((d[c] for d in latest if c in d and d[c][0] is not None), (None, None))
            assert r[c] == (old[c] if old[c] is not None else value), (r.id, c)
            assert (c in r.filled_columns) == (old[c] is None and value is not None)
            filled += c in r.filled_columns
            if size is not None:
                name = {"cast": "cast_size", "director": "crew_size"}[c]
                assert r[name] == (size if c in r.filled_columns else old[name])
        was_null = [f.name for f in schemas.FILM_CATALOGUE if old[f.name] is None and r[f.name] is not None]
        assert r.filled_columns == was_null and r.origin_country == old.origin_country
        assert all(r[f.name] == old[f.name] for f in schemas.FILM_CATALOGUE
                   if old[f.name] is not None and f.name not in ("cast_size", "crew_size"))
    assert filled > 0
    again = fill_catalogue_gaps(spark, out, responses, out)
    assert again.where("size(filled_columns) > 0").isEmpty() and again.count() == len(films)
