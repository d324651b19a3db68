"""Declared schemas of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FETCH_REQUESTS = _struct(
    ("request_id", _L), ("run_id", _L), ("position", _I), ("film_id", _L),
    ("requested_at", T.TimestampNTZType()),
)

API_RESPONSES = _struct(
    ("response_id", _L), ("request_id", _L), ("film_id", _L), ("endpoint", _S),
    ("attempt", _I), ("status_code", _I), ("error", _S),
    ("fetched_at", T.TimestampNTZType()), ("landed_at", T.TimestampNTZType()),
    ("elapsed_ms", _I), ("body", _S),
)

COLLECTION = _struct(("id", _L), ("name", _S), ("poster_path", _S), ("backdrop_path", _S))
GENRE = _struct(("id", _L), ("name", _S))
COMPANY = _struct(("id", _L), ("logo_path", _S), ("name", _S), ("origin_country", _S))
COUNTRY = _struct(("iso_3166_1", _S), ("name", _S))
LANGUAGE = _struct(("english_name", _S), ("iso_639_1", _S), ("name", _S))

# The details document of one film, field by field, as the web service sends it.
DETAILS = _struct(
    ("adult", _B), ("backdrop_path", _S), ("belongs_to_collection", COLLECTION),
    ("budget", _L), ("genres", T.ArrayType(GENRE)), ("homepage", _S), ("id", _L),
    ("imdb_id", _S), ("origin_country", T.ArrayType(_S)), ("original_language", _S),
    ("original_title", _S), ("overview", _S), ("popularity", _D), ("poster_path", _S),
    ("production_companies", T.ArrayType(COMPANY)),
    ("production_countries", T.ArrayType(COUNTRY)), ("release_date", _S),
    ("revenue", _L), ("runtime", _L), ("spoken_languages", T.ArrayType(LANGUAGE)),
    ("status", _S), ("tagline", _S), ("title", _S), ("video", _B),
    ("vote_average", _D), ("vote_count", _L),
)

# The credits document, limited to the fields the credit summary reads.
CREDITS = _struct(
    ("cast", T.ArrayType(_struct(("name", _S)))),
    ("crew", T.ArrayType(_struct(("name", _S), ("job", _S)))),
)

# Credit summary columns appended to the details columns in the raw table.
CREDIT_SUMMARY = _struct(
    ("cast", T.ArrayType(_S)), ("cast_size", _I), ("director", T.ArrayType(_S)), ("crew_size", _I),
)

# The raw film table as exported by earlier extractions: nested values and
# numbers are text, credit names are joined with a pipe.
FILM_RAW = _struct(
    ("row_seq", _L), ("adult", _B), ("backdrop_path", _S), ("belongs_to_collection", _S),
    ("budget", _S), ("genres", _S), ("homepage", _S), ("id", _L), ("imdb_id", _S),
    ("origin_country", _S), ("original_language", _S), ("original_title", _S),
    ("overview", _S), ("popularity", _S), ("poster_path", _S),
    ("production_companies", _S), ("production_countries", _S), ("release_date", _S),
    ("revenue", _S), ("runtime", _S), ("spoken_languages", _S), ("status", _S),
    ("tagline", _S), ("title", _S), ("video", _B), ("vote_average", _S),
    ("vote_count", _S), ("cast", _S), ("cast_size", _I), ("director", _S), ("crew_size", _I),
)

# Multi-valued film attributes: arrays in the clean table, pipe-joined text in
# the catalogue (flat) layout.
LIST_COLUMNS = (
    "genres", "production_companies", "production_countries", "spoken_languages", "cast", "director",
)

# Columns dropped first when cleaning the raw table.
DROPPED_COLUMNS = ("adult", "imdb_id", "original_title", "video", "homepage")

# Clean-table column order: the preferred 22 columns, then the two that pass through.
CLEAN_COLUMNS = (
    "id", "title", "tagline", "release_date", "genres", "belongs_to_collection",
    "original_language", "budget_musd", "revenue_musd", "production_companies",
    "production_countries", "vote_count", "vote_average", "popularity", "runtime",
    "overview", "spoken_languages", "poster_path", "cast", "cast_size", "director",
    "crew_size", "backdrop_path", "origin_country",
)

_CLEAN_TYPES = {
    "id": _L, "title": _S, "tagline": _S, "release_date": T.DateType(),
    "belongs_to_collection": _S, "original_language": _S, "budget_musd": _D,
    "revenue_musd": _D, "vote_count": _L, "vote_average": _D, "popularity": _D,
    "runtime": _L, "overview": _S, "poster_path": _S, "cast_size": _I, "crew_size": _I,
    "backdrop_path": _S, "origin_country": _S,
}

CLEAN_FILMS = _struct(*[
    (c, T.ArrayType(_S) if c in LIST_COLUMNS else _CLEAN_TYPES[c]) for c in CLEAN_COLUMNS
])

FILM_CATALOGUE = _struct(*[(c, _S if c in LIST_COLUMNS else _CLEAN_TYPES[c]) for c in CLEAN_COLUMNS])
