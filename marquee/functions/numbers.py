"""Lenient number parsing, rounding and null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import strip_ws

# Optionally signed decimal or exponent notation: 12, -3.5, .5, 5., 1e3, 2.5E-4.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def number_from_text(trimmed: Column) -> Column:
    """Double from already-trimmed text that is a plain decimal or exponent number.

    The pattern test comes first so the cast never sees text Java would accept
    but a plain number parser would not (for instance a trailing 'd').
    """
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def finite(col: Column) -> Column:
    """Null out NaN and the infinities (an overflowing exponent such as 1e400)."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def whole(col: Column) -> Column:
    """A finite double that is a whole number, as bigint; else null."""
    return F.when(col == F.floor(col), col.try_cast("bigint"))


def parse_numbers(df: DataFrame, doubles: list[str], wholes: list[str]) -> DataFrame:
    """Parse text columns in place: surrounding white space ignored, anything but
    a plain decimal or exponent number (NaN, infinity, '1,000', '1d', empty) is
    null, and ``wholes`` must also be whole numbers (12.0 is 12)."""
    cols = doubles + wholes
    if not cols:
        return df
    staged = df.withColumns({c: strip_ws(F.col(c).cast("string")) for c in cols})
    staged = staged.withColumns({c: number_from_text(F.col(c)) for c in cols})
    staged = staged.withColumns({c: finite(F.col(c)) for c in cols})
    return staged.withColumns({c: whole(F.col(c)) for c in wholes}) if wholes else staged


def round2(col: Column) -> Column:
    """Round to 2 places with halves to even on the binary value: rint(x*100)/100."""
    return F.rint(col * F.lit(100.0)) / F.lit(100.0)


def sum0(col: Column) -> Column:
    """Sum of non-null values; 0 when there are none (or no rows)."""
    return F.coalesce(F.sum(col), F.lit(0.0))
