"""Actor separation against a plain breadth-first search."""

import os
from collections import defaultdict

import pytest

from marquee.operators.separation import actor_separation
from marquee.sources.tables import read_table


def plain_search(casts, start=None):
    films = defaultdict(list)
    for cast in casts:
        names = {name.strip() for name in (cast or "").split("|")} - {""}
        for name in names:
            films[name].append(names)
    start = start or min(films, key=lambda name: (-len(films[name]), name), default=None)
    found = {start: 0} if start in films else {}
    queue = list(found)
    for name in queue:
        for other in {o for names in films[name] for o in names} - found.keys():
            found[other] = found[name] + 1
            queue.append(other)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distances_equal_a_plain_search(spark, data_root, folder):
    films = read_table(spark, os.path.join(data_root, folder), "film_catalogue")
    got = actor_separation(films).collect()
    expected = plain_search([r.cast for r in films.select("cast").collect()])
    assert len(got) == len(expected) and {r.actor: r.distance for r in got} == expected


def test_chains_islands_and_odd_names(spark):
    # Made-up casts: a chain of twelve, an island, copies, blanks and an actor alone.
    casts = [f"p{i}|p{i + 1}" for i in range(11)] + ["q1|q2", " p3 | p3|", "| |", "", None, "alone", "P3|q1"]
    films = spark.createDataFrame([*enumerate(casts)], "id long, cast string")
    for start in ("p0", None, "alone", "nobody"):
        got = {r.actor: r.distance for r in actor_separation(films, start).collect()}
        assert got == plain_search(casts, start)
    assert actor_separation(films.where("false")).collect() == []
