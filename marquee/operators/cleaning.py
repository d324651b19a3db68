"""Cleaning the raw film table into one typed row per released film.

The chain, in order: type every raw row (decode nested text, coerce numbers
and dates, money in millions, zeros and placeholder text to null), keep each
id's first row in input order, require id and title, drop sparse rows, keep
released films and order the columns.  Typing is a per-row projection, so it
runs before the only shuffle and the shuffle carries decoded names rather than
literal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.nested import NAMED_ITEM, decode_nested_columns, names_columns
from marquee.functions.numbers import finite, parse_numbers, whole
from marquee.functions.text import is_blank, split_literal

# Overview and tagline values that mean "no text" (compared exactly).
PLACEHOLDERS = ("No Data", "N/A", "NA", "None", "Unknown", "")

# Columns whose zeros mean "unknown".
ZERO_MEANS_MISSING = ("budget_musd", "revenue_musd", "runtime")

# Release dates must be exactly yyyy-MM-dd (year 0000 does not exist).
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Minimum number of non-null values a film row needs to be kept.
MIN_NON_NULL = 10

RELEASED = "Released"

# Columns used only to order rows and never counted as film values.
ORDER_COLUMN = "row_seq"


def _type_of(df: DataFrame, name: str) -> T.DataType | None:
    return df.schema[name].dataType if name in df.columns else None


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(_type_of(df, name), T.StringType)


def _typed_whole(c: Column, t: T.DataType) -> Column:
    if isinstance(t, T.IntegralType):
        return c.cast("bigint")
    return whole(finite(c.cast("double")))


def _list_text(c: Column) -> Column:
    """An array of codes written as literal list text, such as ['US', 'FR']."""
    quoted = F.transform(c, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def null_placeholder(col: Column) -> Column:
    """Null for empty or white-space-only text and the exact placeholder values."""
    return F.when(~col.isin(*PLACEHOLDERS) & ~is_blank(col), col)


def convert_values(df: DataFrame) -> DataFrame:
    """Decode and coerce every raw column, keeping zeros (the audit counts them).

    Columns that are absent are skipped; columns the chain does not know pass
    through.  Already-typed input (from landed documents) passes unchanged.
    """
    cols = set(df.columns)
    # Nested text: decode, then take names.
    records = {"belongs_to_collection": schemas.COLLECTION} if _is_text(df, "belongs_to_collection") else {}
    list_cols = [c for c in ("genres", "production_companies", "production_countries", "spoken_languages")
                 if c in cols]
    text_lists = {c: NAMED_ITEM for c in list_cols if _is_text(df, c)}
    out = decode_nested_columns(df, records, text_lists)
    typed_lists = {}
    for c in list_cols:
        t = _type_of(df, c)
        if isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StructType) \
                and "english_name" not in t.elementType.fieldNames():
            typed_lists[c] = F.transform(F.col(c), lambda x: F.struct(
                x["name"].alias("name"), F.lit(None).cast("string").alias("english_name")))
    out = out.withColumns(typed_lists) if typed_lists else out
    out = names_columns(out, list_cols)
    if "belongs_to_collection" in cols:
        t = _type_of(df, "belongs_to_collection")
        if isinstance(t, T.StructType):
            name = F.col("belongs_to_collection")["name"] if "name" in t.fieldNames() else F.lit(None)
        else:
            name = F.col("belongs_to_collection")["name"] if records else F.col("belongs_to_collection")
        out = out.withColumn("belongs_to_collection", name.cast("string"))

    # Numbers held as text are parsed; typed numbers are cast.
    doubles = [c for c in ("budget", "revenue", "popularity", "vote_average") if c in cols]
    wholes = [c for c in ("vote_count", "runtime", "id") if c in cols]
    out = parse_numbers(out, [c for c in doubles if _is_text(df, c)], [c for c in wholes if _is_text(df, c)])
    casts = {c: finite(F.col(c).cast("double")) for c in doubles if not _is_text(df, c)}
    casts.update({c: _typed_whole(F.col(c), _type_of(df, c)) for c in wholes if not _is_text(df, c)})

    # Credit names: pipe-joined text is split; arrays pass; empty is null.
    for c in ("cast", "director"):
        if c in cols:
            casts[c] = (F.when(F.col(c) != F.lit(""), split_literal(F.col(c))) if _is_text(df, c)
                        else F.when(F.size(F.col(c)) > 0, F.col(c)))
    if "release_date" in cols:
        if _is_text(df, "release_date"):
            d = F.col("release_date")
            casts["release_date"] = F.when(d.rlike(DATE_PATTERN), F.try_to_date(d, "yyyy-MM-dd"))
        else:
            casts["release_date"] = F.to_date(F.col("release_date"))
    if "origin_country" in cols and isinstance(_type_of(df, "origin_country"), T.ArrayType):
        casts["origin_country"] = _list_text(F.col("origin_country"))
    for c in ("cast_size", "crew_size"):
        if c in cols:
            casts[c] = F.col(c).cast("int")
    out = out.withColumns(casts) if casts else out

    money = {f"{c}_musd": F.col(c) / F.lit(1_000_000.0) for c in ("budget", "revenue") if c in cols}
    out = out.withColumns(money) if money else out
    return out.drop("budget", "revenue", *schemas.DROPPED_COLUMNS)


def null_missing(df: DataFrame) -> DataFrame:
    """Zeros in money and runtime, and placeholder overview/tagline text, become null."""
    out = {c: F.nullif(F.col(c), F.lit(0)) for c in ZERO_MEANS_MISSING if c in df.columns}
    out.update({c: null_placeholder(F.col(c)) for c in ("overview", "tagline") if c in df.columns})
    return df.withColumns(out) if out else df


def typed_films(df: DataFrame) -> DataFrame:
    """Every raw row typed, with zeros and placeholders nulled, before any row is removed."""
    return null_missing(convert_values(df))


def typed_raw_films(raw: DataFrame) -> DataFrame:
    """One row per raw row with its typed numbers, money, date and texts."""
    typed = typed_films(raw)
    return typed.select(
        "row_seq", "id", "budget_musd", "revenue_musd", "popularity", "vote_average",
        "vote_count", "runtime", "release_date", "overview", "tagline",
    )


def keep_first_per_id(df: DataFrame, order: tuple[str, ...] = (ORDER_COLUMN,)) -> DataFrame:
    """The first row of every non-null id in ``order`` order, then rows with a title.

    A ``row_number() == 1`` filter is planned as a group limit on both sides of
    the shuffle, so every map task sends at most one row per id and a hot id
    cannot overload its reducer.  A first copy without a title removes the
    film: later copies never stand in for it.
    """
    w = Window.partitionBy("id").orderBy(*[F.col(c).asc() for c in order])
    firsts = (df.where(F.col("id").isNotNull())
                .withColumn("_first", F.row_number().over(w))
                .where(F.col("_first") == 1)
                .drop("_first"))
    return firsts.where(F.col("title").isNotNull())


def first_copy_per_film(raw: DataFrame) -> DataFrame:
    """Each kept film id with the row_seq and title of its first raw row."""
    return keep_first_per_id(raw.select("id", "row_seq", "title"))


def non_null_count(df: DataFrame, exclude: tuple[str, ...] = (ORDER_COLUMN,)) -> Column:
    """Number of non-null values in a row, over every column but ``exclude``."""
    cols = [c for c in df.columns if c not in exclude and not c.startswith("_")]
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def order_columns(df: DataFrame, keys: tuple[str, ...] = (ORDER_COLUMN,)) -> DataFrame:
    """Preferred clean-table columns first, the rest in their existing order."""
    preferred = [c for c in schemas.CLEAN_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in preferred and c not in keys and not c.startswith("_")]
    return df.select(*preferred, *rest)


# Columns of the raw table built from landed responses that order its rows.
EXTRACT_KEYS = ("run_id", "position", "request_id")


def tag_first_rows(raw: DataFrame, min_non_null: int = MIN_NON_NULL,
                   keys: tuple[str, ...] = (ORDER_COLUMN,)) -> DataFrame:
    """First titled rows per id, tagged with the first later rule they fail.

    ``keys`` order the input rows (first wins) and are not film values.
    """
    typed = typed_films(raw)
    firsts = keep_first_per_id(typed, keys)
    firsts = firsts.withColumn("_values", non_null_count(firsts, keys))
    status_ok = (F.col("status") == F.lit(RELEASED)) if "status" in firsts.columns else F.lit(True)
    return firsts.withColumn(
        "_rule",
        F.when(F.col("_values") < min_non_null, F.lit("sparse"))
         .when(~F.coalesce(status_ok, F.lit(False)), F.lit("unreleased"))
         .otherwise(F.lit("kept")),
    )


def clean_films(raw: DataFrame, min_non_null: int = MIN_NON_NULL,
                keys: tuple[str, ...] = (ORDER_COLUMN,)) -> DataFrame:
    """Clean the raw film table into one typed row per released film."""
    return clean_from_tagged(tag_first_rows(raw, min_non_null, keys), keys)


def clean_from_tagged(tagged: DataFrame, keys: tuple[str, ...] = (ORDER_COLUMN,)) -> DataFrame:
    kept = tagged.where(F.col("_rule") == F.lit("kept"))
    return order_columns(kept.drop("status"), keys)


def cleaning_audit(raw: DataFrame, min_non_null: int = MIN_NON_NULL,
                   keys: tuple[str, ...] = (ORDER_COLUMN,)) -> DataFrame:
    """One row counting what cleaning changed."""
    return audit_from_tagged(raw, tag_first_rows(raw, min_non_null, keys))


def audit_from_tagged(raw: DataFrame, tagged: DataFrame) -> DataFrame:
    """Audit counts in one global aggregate over the raw rows and the tagged first rows.

    The two inputs are stacked with a source tag, so a single partial and final
    aggregate computes every count.
    """
    conv = convert_values(raw.select(*[c for c in ("budget", "revenue", "runtime") if c in raw.columns]))
    zero_cols = [c for c in ZERO_MEANS_MISSING if c in conv.columns]
    whole = conv.select(F.lit(True).alias("_raw"),
                        *[(F.col(c) == 0).alias(f"_zero_{c}") for c in zero_cols])
    firsts = tagged.select(F.lit(False).alias("_raw"), "_rule")
    stacked = whole.unionByName(firsts, allowMissingColumns=True)

    def zeros(c: str) -> Column:
        return F.count_if(F.col(f"_zero_{c}")) if c in zero_cols else F.lit(0).cast("bigint")

    is_first = ~F.col("_raw")
    return stacked.agg(
        F.count_if(F.col("_raw")).alias("rows_in"),
        zeros("budget_musd").alias("zero_budget"),
        zeros("revenue_musd").alias("zero_revenue"),
        zeros("runtime").alias("zero_runtime"),
        (F.count_if(F.col("_raw")) - F.count_if(is_first)).alias("removed_duplicate_or_invalid"),
        F.count_if(F.col("_rule") == "sparse").alias("removed_sparse"),
        F.count_if(F.col("_rule") == "unreleased").alias("removed_unreleased"),
        F.count_if(F.col("_rule") == "kept").alias("rows_out"),
    )


def flatten_nested(raw: DataFrame) -> DataFrame:
    """The collection name and name lists decoded from the raw nested text."""
    nested = ["row_seq", "belongs_to_collection", "genres", "production_companies",
              "production_countries", "spoken_languages"]
    return convert_values(raw.select(*nested)).select(*nested)
