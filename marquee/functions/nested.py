"""Decoding nested values held as text.

Raw film exports hold records and lists of records as Python literal text
(single quotes, None/True/False, backslash escapes such as \\xa0) or as JSON.
Both are turned into JSON-compatible text with regular expressions and
decoded by ``from_json`` inside the JVM, so no Python worker is involved.

Decoding is staged over two projections: the parse result is one column that
later expressions read, so each value is parsed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import is_blank

# One possessive pattern per Python keyword: skip whole quoted strings and any
# other character that does not start the keyword, then match the keyword.
# \G chains the matches, so only keywords outside quoted text are replaced.
# Possessive quantifiers keep the match iterative on very long literals.
_KEYWORD_PATTERN = (
    r"""\G((?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!{w})[^'"])*+){w}"""
)
_KEYWORDS = (("None", "null"), ("True", "true"), ("False", "false"))

# A \xNN escape not itself preceded by an escaped backslash becomes \u00NN.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x"

# A \UNNNNNNNN escape, which JSON lacks, likewise; JSON's own escapes stop at \uNNNN.
_WIDE_ESCAPE = r"(?<=(?<!\\)(?:\\\\){0,20})\\U(?=000[0-9a-f]{5}|0010[0-9a-f]{4})"

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "columnNameOfCorruptRecord": _CORRUPT,
    "mode": "PERMISSIVE",
}

# Item fields read from every list of records: the name, and the English name
# used when the name is missing or empty (spoken languages carry both).
NAMED_ITEM = T.StructType([
    T.StructField("name", T.StringType(), True), T.StructField("english_name", T.StringType(), True),
])


def literal_to_json(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rewrite Python literal text in ``cols`` as JSON-compatible text, in place.

    Single quotes stay (``from_json`` accepts them); JSON text passes through
    unchanged.  Each rewrite is its own projection and runs only on values that
    contain its keyword, so most values skip the regular expressions.
    """
    out = df
    for word, json_word in _KEYWORDS:
        pattern = _KEYWORD_PATTERN.format(w=word)
        out = out.withColumns({
            c: F.when(F.col(c).contains(word), F.regexp_replace(F.col(c), pattern, "$1" + json_word))
                .otherwise(F.col(c))
            for c in cols
        })
    out = out.withColumns({
        c: F.when(F.col(c).contains("\\x"), F.regexp_replace(F.col(c), _HEX_ESCAPE, "$1\\\\u00"))
            .otherwise(F.col(c))
        for c in cols
    })
    return out.withColumns({
        c: F.when(F.col(c).contains("\\U"), _wide_characters(F.col(c))).otherwise(F.col(c)) for c in cols
    })


def _wide_characters(text: Column) -> Column:
    """``text`` with the characters that its eight-digit escapes stand for."""
    def character(piece: Column) -> Column:
        return F.concat(F.decode(F.unhex(F.substring(piece, 1, 8)), "UTF-32"), F.substr(piece, F.lit(9)))

    pieces = F.split(text, _WIDE_ESCAPE)
    return F.array_join(F.transform(pieces, lambda p, i: F.when(i == 0, p).otherwise(character(p))), "")


def _parse(text: Column, value_type: T.DataType, opener: str) -> Column:
    """A struct of the decoded value as the only item of ``v``, the corrupt-record text
    and the outer-shape test.  The text is wrapped as a list in an object, so a parse failure
    anywhere, or more text behind the value, shows up in the corrupt-record column or in ``v``."""
    wrapped = F.concat(F.lit('{"v":['), text, F.lit("]}"))
    schema = T.StructType([
        T.StructField("v", T.ArrayType(value_type), True), T.StructField(_CORRUPT, T.StringType(), True),
    ])
    shape = text.startswith(opener)
    # Text of the wrong outer shape is never parsed: a failed parse is costly.
    return F.struct(F.when(shape, F.from_json(wrapped, schema, _JSON_OPTIONS)).alias("p"),
                    shape.alias("shape"))


def _value(parsed: Column) -> Column:
    one = parsed["p"][_CORRUPT].isNull() & (F.size(parsed["p"]["v"]) == 1)
    return F.when(parsed["shape"] & one, F.get(parsed["p"]["v"], F.lit(0)))


def names_of(arr: Column) -> Column:
    """Item names of a list of records, in order, duplicates kept, blanks dropped.

    Each item gives its ``name``, or its ``english_name`` when the name is
    missing or empty.  Works on an already materialised array column.
    """
    names = F.transform(arr, lambda x: F.coalesce(F.nullif(x["name"], F.lit("")), x["english_name"]))
    return F.filter(names, lambda x: x.isNotNull() & ~is_blank(x))


def decode_nested_columns(df: DataFrame, records: dict[str, T.StructType],
                          record_lists: dict[str, T.StructType]) -> DataFrame:
    """Decode text columns in place: ``records`` to structs, ``record_lists`` to
    arrays of structs.  Malformed text or the wrong outer shape gives null, and
    a list must hold records only (``[None]`` or ``[1, 2]`` give null)."""
    cols = list(records) + list(record_lists)
    if not cols:
        return df
    staged = df.withColumns({c: F.ltrim(F.col(c), F.lit(" \t\r\n")) for c in cols})
    staged = literal_to_json(staged, cols)
    parsed = {c: _parse(F.col(c), s, "{") for c, s in records.items()}
    parsed.update({c: _parse(F.col(c), T.ArrayType(s), "[") for c, s in record_lists.items()})
    staged = staged.withColumns(parsed)
    staged = staged.withColumns({c: _value(F.col(c)) for c in cols})
    whole = {c: F.when(~F.exists(F.col(c), lambda x: x.isNull()), F.col(c)) for c in record_lists}
    return staged.withColumns(whole) if whole else staged


def names_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace arrays of records by their names; no names gives null."""
    if not cols:
        return df
    staged = df.withColumns({c: names_of(F.col(c)) for c in cols})
    return staged.withColumns({c: F.when(F.size(F.col(c)) > 0, F.col(c)) for c in cols})
