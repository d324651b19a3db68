"""Histories, sequels and run times, compared with plain row-by-row versions."""

import os

import pyarrow.parquet as pq
import pytest

from marquee import queries
from marquee.operators.history import TRACKED, latest_catalogue
from marquee.schemas import FILM_CATALOGUE
from marquee.sources.tables import read_table

COLUMNS = [f.name for f in FILM_CATALOGUE.fields]


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def _merge(base):
    """Changes per refresh and versions per film, by merging one refresh after the other."""
    now = {r["id"]: {c: r[c] for c in COLUMNS} for r in _rows(base, "film_catalogue")}
    versions = {i: [(None, tuple(r[c] for c in TRACKED))] for i, r in now.items()}
    refreshes = {}
    for r in sorted(_rows(base, "film_refreshes"), key=lambda r: r["refresh_row"]):
        refreshes.setdefault(r["refreshed_at"], {}).setdefault(r["id"], {c: r[c] for c in COLUMNS})
    changes = {}
    for at, films in sorted(refreshes.items()):
        changes |= {(at, i): ("unchanged", ()) for i in now}
        for i, film in films.items():
            differing = tuple(c for c in COLUMNS if i in now and film[c] != now[i][c])
            changes[at, i] = ("added", ()) if i not in now else ("replaced" if differing else "unchanged", differing)
            values = tuple(film[c] for c in TRACKED)
            if i not in now or versions[i][-1][1] != values:
                versions.setdefault(i, []).append((at, values))
            now[i] = film
    return changes, versions, now


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_changes_and_history_equal_merging_in_turn(spark, data_root, which):
    base = os.path.join(data_root, which)
    changes, versions, now = _merge(base)
    got = {(r.refreshed_at, r.id): (r.change, tuple(r.changed_columns))
           for r in queries.catalogue_changes(spark, base).collect()}
    assert got == changes
    history = {(r.id, r.version): (r.valid_from, r.valid_to, tuple(r[c] for c in TRACKED))
               for r in queries.film_history(spark, base).collect()}
    assert history == {(i, n + 1): (at, vs[n + 1][0] if n + 1 < len(vs) else None, values)
                       for i, vs in versions.items() for n, (at, values) in enumerate(vs)}
    latest = latest_catalogue(read_table(spark, base, "film_catalogue"), read_table(spark, base, "film_refreshes"))
    assert {r.id: r.asDict() for r in latest.collect()} == now


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_places_by_popularity_after_each_refresh(spark, data_root, which):
    base = os.path.join(data_root, which)
    now = {r["id"]: (r["title"], r["popularity"]) for r in _rows(base, "film_catalogue")}

    def places():
        order = sorted((i for i in now if now[i][1] is not None), key=lambda i: (-now[i][1], i))
        return {i: n for n, i in enumerate(order, 1)}

    rows, expected, before = _rows(base, "film_refreshes"), {}, places()
    for at in sorted({r["refreshed_at"] for r in rows}):
        # The lowest refresh_row of a film is merged last.
        for r in sorted((r for r in rows if r["refreshed_at"] == at), key=lambda r: -r["refresh_row"]):
            now[r["id"]] = (r["title"], r["popularity"])
        after = places()
        for i, place in after.items():
            gained = before[i] - place if i in before else None
            expected[at, i] = (*now[i], place, before.get(i), gained)
        before = after
    got = queries.popularity_movements(spark, base).collect()
    assert len(got) == len(expected) and {(r.refreshed_at, r.id): tuple(r[2:]) for r in got} == expected


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_sequels_follow_the_film_before(spark, data_root, which):
    base = os.path.join(data_root, which)
    franchises, expected = {}, {}
    for r in _rows(base, "film_catalogue"):
        if r["belongs_to_collection"] is not None and r["release_date"] is not None:
            franchises.setdefault(r["belongs_to_collection"], []).append(r)
    for films in franchises.values():
        films.sort(key=lambda r: (r["release_date"], r["id"]))
        for n, (film, before) in enumerate(zip(films, [None, *films])):
            old, new = before and before["revenue_musd"], film["revenue_musd"]
            rates = before and before["vote_average"], film["vote_average"]
            expected[film["id"]] = (n + 1, (new - old) / old * 100 if new is not None and old and old > 0 else None,
                                    None if None in rates else rates[1] - rates[0])
    got = {r.id: (r.instalment, r.revenue_change_percent, r.rating_change)
           for r in queries.sequel_performance(spark, base).collect()}
    assert got == {i: pytest.approx(e, nan_ok=True) for i, e in expected.items()}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_run_durations(spark, data_root, which):
    base = os.path.join(data_root, which)
    runs, run_of = {}, {}
    for r in _rows(base, "fetch_requests"):
        run_of[r["request_id"]] = r["run_id"]
        runs.setdefault(r["run_id"], ([], [], []))[0].append(r["requested_at"])
    for r in {r["response_id"]: r for r in _rows(base, "api_responses")}.values():
        if r["request_id"] in run_of:
            run = runs[run_of[r["request_id"]]]
            run[1].append(r["landed_at"])
            run[2].append(2.0 ** (r["attempt"] - 2) if r["attempt"] > 1 else 0.0)
    got = {r.run_id: r for r in queries.run_durations(spark, base).collect()}
    assert got.keys() == runs.keys()
    for run, (asked, landed, waits) in runs.items():
        wall = (max(landed) - min(asked)).total_seconds() if landed else None
        assert (got[run].started_at, got[run].last_landed_at) == (min(asked), max(landed, default=None))
        assert (got[run].wall_seconds, got[run].retry_wait_seconds) == (wall, sum(waits))
        assert got[run].retry_wait_share == (pytest.approx(sum(waits) / wall) if wall and wall > 0 else None)
