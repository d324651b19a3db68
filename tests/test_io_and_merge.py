"""CSV round trips, versioned writes and the catalogue merge."""

import os

from pyspark.sql import functions as F

from compare import diff
from marquee import schemas
from marquee.operators import catalogue as cat
from marquee.operators import cleaning
from marquee.plans.refresh import upsert_from_raw
from marquee.sources import csv_files, versioned
from marquee.sources.tables import read_table, table_path


def _same(a, b):
    return diff(a.collect(), a.columns, b.collect(), b.columns)


def test_raw_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up raw rows with quotes, commas, line breaks, tabs, padding and non-Latin text.
    base = {f.name: None for f in schemas.FILM_RAW.fields}
    rows = [
        {**base, "row_seq": 1, "id": 7, "cast_size": 0, "crew_size": 0,
         "title": 'He said "hi", then\nleft', "overview": "  padded\t", "tagline": "日本語 ünïcode"},
        {**base, "row_seq": 2, "id": 8, "cast_size": 3, "crew_size": 1, "title": "NA", "overview": "",
         "adult": True, "budget": " 1,000 "},
    ]
    df = spark.createDataFrame(rows, schemas.FILM_RAW)
    back = {r.row_seq: r for r in csv_files.read_raw_csv(spark, _write(csv_files.write_raw_csv, df, tmp_path)).collect()}
    assert back[1].title == 'He said "hi", then\nleft'
    assert back[1].overview == "  padded\t" and back[1].tagline == "日本語 ünïcode"
    assert back[2].title is None and back[2].overview is None and back[2].adult is True
    assert back[2].budget == " 1,000 " and back[2].cast_size == 3


def _write(fn, df, tmp_path):
    path = str(tmp_path / "csv")
    fn(df, path)
    return path


def test_clean_csv_round_trip(spark, data_root, tmp_path):
    clean = cleaning.clean_films(read_table(spark, os.path.join(data_root, "odd"), "film_raw"))
    path = str(tmp_path / "clean")
    csv_files.write_clean_csv(clean, path)
    back = csv_files.read_clean_csv(spark, path)
    markers = csv_files.MISSING_MARKERS
    expected = clean.withColumns({
        f.name: F.when(~F.col(f.name).isin(*markers) & (F.col(f.name) != ""), F.col(f.name))
        for f in schemas.CLEAN_FILMS.fields if f.dataType.simpleString() == "string"})
    assert _same(back, expected) is None


def test_versions_ignore_uncommitted_writes(spark, tmp_path):
    root = str(tmp_path / "t")
    assert versioned.current_version(spark, root) is None
    versioned.write_version(spark.range(3), root)
    os.makedirs(os.path.join(root, "version=000002"))  # a write that failed before committing
    assert versioned.read_current(spark, root).count() == 3
    versioned.write_version(spark.range(5), root)
    assert versioned.current_version(spark, root).endswith("version=000003")
    assert versioned.read_current(spark, root).count() == 5


def test_upsert_is_idempotent(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    first = upsert_from_raw(spark, table_path(base, "film_raw"), table_path(base, "film_catalogue"),
                            str(tmp_path / "cat"))
    again = upsert_from_raw(spark, table_path(base, "film_raw"), str(tmp_path / "cat"), str(tmp_path / "cat"))
    assert _same(first, again) is None
    assert first.select("id").distinct().count() == first.count()
    clean_ids = {r.id for r in cleaning.clean_films(read_table(spark, base, "film_raw")).select("id").collect()}
    assert {r.id for r in first.where("from_raw").collect()} == clean_ids
    kept = read_table(spark, base, "film_catalogue").join(first.where(~F.col("from_raw")).select("id"), "id")
    assert _same(cat.to_catalogue_layout(kept), first.where(~F.col("from_raw")).drop("from_raw")) is None
