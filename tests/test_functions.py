"""Edge cases of the column functions and small operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.nested import NAMED_ITEM, decode_nested_columns, names_columns
from marquee.functions.numbers import parse_numbers, round2
from marquee.operators import cleaning, ranking, reports, search
from marquee.operators.aggregates import exact_median
from marquee.operators.responses import credit_columns
from marquee.schemas import CREDITS, FILM_CATALOGUE


def _one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def test_numbers(spark):
    df = _one_col(spark, [" 12 ", "1e3", "abc", "1,000", "NaN", "1d", "12.0", "12.5", "", None, "1e400"])
    out = parse_numbers(df.withColumn("w", F.col("s")), ["s"], ["w"]).collect()
    assert [r.s for r in out] == [12.0, 1000.0, None, None, None, None, 12.0, 12.5, None, None, None]
    assert [r.w for r in out] == [12, 1000, None, None, None, None, 12, None, None, None, None]


def test_dates_and_placeholders(spark):
    rows = [("2020-02-30", "N/A"), ("2020", "n/a"), ("", "\t"), ("2021-03-04", " NA "), (None, "  ")]
    df = spark.createDataFrame(rows, "release_date string, overview string")
    out = cleaning.null_missing(cleaning.convert_values(df)).collect()
    assert [r.release_date for r in out] == [None, None, None, dt.date(2021, 3, 4), None]
    assert [r.overview for r in out] == [None, "n/a", None, " NA ", None]


def test_literal_decoding(spark):
    texts = [
        "[{'id': 1, 'name': 'None of It', 'logo_path': None}]",
        "[{'name': \"O'Brien\"}, {'name': 'True Story'}]",
        "[{'name': 'a\\xa0b'}]",
        '[{"name": "Zo\\u00eb"}]',
        "[{'name': 'x'}, {'id'",
        "{'name': 'bare record'}",
        "[None]",
        "[]",
        "[{'name': '', 'english_name': 'Xhosa'}, {'name': '  '}]",
        "nan",
        None,
    ]
    df = _one_col(spark, texts, "genres")
    out = names_columns(decode_nested_columns(df, {}, {"genres": NAMED_ITEM}), ["genres"]).collect()
    assert [r.genres for r in out] == [
        ["None of It"], ["O'Brien", "True Story"], ["a\xa0b"], ["Zoë"], None, None, None, None,
        ["Xhosa"], None, None]


def test_collection_decoding(spark):
    df = _one_col(spark, ["{'id': 1, 'name': 'Saga', 'poster_path': None}", "{}", "{'name': ''}", "[]", ""],
                  "belongs_to_collection")
    out = cleaning.convert_values(df).collect()
    assert [r.belongs_to_collection for r in out] == ["Saga", None, "", None, None]


def test_credit_summary_rules(spark):
    # Made-up credits documents: none, seven cast members, a lower-case and an assistant director.
    docs = [
        (None,),
        (([{"name": f"Actor {i}"} for i in range(7)], [{"name": "D", "job": "Director"},
                                                      {"name": "A", "job": "Assistant Director"},
                                                      {"name": "d", "job": "director"},
                                                      {"name": None, "job": "Director"}]),),
    ]
    df = spark.createDataFrame(docs, T.StructType([T.StructField("doc", CREDITS)]))
    out = df.select(credit_columns(F.col("doc")).alias("c")).select("c.*").collect()
    assert out[0].cast is None and out[0].cast_size == 0 and out[0].director is None and out[0].crew_size == 0
    assert out[1].cast == [f"Actor {i}" for i in range(5)] and out[1].cast_size == 7
    assert out[1].director == ["D"] and out[1].crew_size == 4


def test_round2_halves_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (1.015,), (2.675,)], "x double")
    assert [r.y for r in df.select(round2(F.col("x")).alias("y")).collect()] == [0.12, 1.0, 1.01, 2.68]


def _catalogue(spark, rows):
    base = {f.name: None for f in FILM_CATALOGUE.fields}
    full = [{**base, "cast_size": 0, "crew_size": 0, **r} for r in rows]
    return spark.createDataFrame(full, FILM_CATALOGUE)


def test_rankings_thresholds_and_ties(spark):
    films = _catalogue(spark, [
        {"id": 3, "title": "c", "budget_musd": 10.0, "revenue_musd": 30.0, "vote_count": 10, "vote_average": 5.0},
        {"id": 1, "title": "a", "budget_musd": 9.99, "revenue_musd": 99.0, "vote_count": 9, "vote_average": 9.0},
        {"id": 2, "title": "b", "budget_musd": 20.0, "revenue_musd": 60.0, "vote_count": 10, "vote_average": 5.0},
        {"id": 4, "title": "d", "budget_musd": None, "revenue_musd": None, "vote_count": None},
    ])
    roi = ranking.ranking(films, "highest_roi").collect()
    assert [(r["rank"], r.id) for r in roi] == [(1, 2), (2, 3)]
    rated = ranking.ranking(films, "highest_rated").collect()
    assert [r.id for r in rated] == [2, 3]
    assert [r.id for r in ranking.ranking(films, "highest_revenue").collect()] == [1, 2, 3]


def test_search_unicode_and_nulls_last(spark):
    films = _catalogue(spark, [
        {"id": 1, "title": "a", "genres": "Science Fiction|Drama", "cast": "ZOË Kent", "vote_average": None},
        {"id": 2, "title": "b", "genres": "Science Fiction", "cast": "Zoë Kent", "vote_average": 7.0},
        {"id": 3, "title": "c", "genres": None, "cast": "Zoë Kent", "vote_average": 9.0},
    ])
    out = search.search_films(films, genres=["fiction"], cast="zoë").collect()
    assert [(r.position, r.id) for r in out] == [(1, 2), (2, 1)]
    asc = search.search_films(films, cast="zoë", sort_by="vote_average", ascending=True).collect()
    assert [r.id for r in asc] == [2, 3, 1]
    assert search.search_films(films, min_rating=0).count() == 2


def test_franchise_totals_of_only_nulls(spark):
    films = _catalogue(spark, [
        {"id": 1, "title": "a", "belongs_to_collection": "Empty Saga"},
        {"id": 2, "title": "b", "belongs_to_collection": "", "revenue_musd": 5.0},
    ])
    out = {r.franchise: r for r in reports.top_franchises(films).collect()}
    assert out["Empty Saga"].total_revenue_musd == 0.0 and out["Empty Saga"].mean_revenue_musd is None
    assert out[""].total_revenue_musd == 5.0


@pytest.mark.parametrize("values", [[1.0], [3.0, 1.0], [5.0, 1.0, 1.0, 2.0, 9.0, 9.0], list(range(1001))])
def test_exact_median(spark, values):
    rows = [("g", float(v)) for v in values] + [("g", None), ("h", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    s = sorted(values)
    k = len(s)
    expected = (s[(k - 1) // 2] + s[k // 2]) / 2
    assert got == {"g": expected}


def test_exact_median_many_ties(spark):
    rows = [("g", 7.0)] * 500 + [("g", float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    s = sorted(v for _, v in rows)
    expected = (s[(len(s) - 1) // 2] + s[len(s) // 2]) / 2
    assert exact_median(df, ["g"], "v", "m").collect()[0].m == expected


def test_literals_with_escapes_control_characters_and_trailing_text(spark):
    from marquee import schemas
    from marquee.functions.nested import decode_nested_columns, names_columns
    # Made-up literals; the last three hold more than one value or an unbalanced one.
    texts = [r"[{'name': 'A\U0001f600B'}]", r"[{'name': 'C:\\Users'}]", "\t[{'name': 'a\tb'}]",
             "[{'name': 'A'}], 'b': 2", "[{'name': 'A'}], []", "[{'name': 'A'}]]"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, g string")
    out = names_columns(decode_nested_columns(df, {}, {"g": schemas.LANGUAGE}), ["g"]).orderBy("i").collect()
    assert [r["g"] for r in out] == [["A\U0001f600B"], ["C:\\Users"], ["a\tb"], None, None, None]
