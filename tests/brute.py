"""Row-at-a-time Python versions of the cleaning rules, for checking the Spark plans.

They decode nested text with the standard ``json`` and ``ast`` modules, which
is independent of the regular-expression rewrite the Spark plan uses.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re

NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
PLACEHOLDERS = {"No Data", "N/A", "NA", "None", "Unknown", ""}
DROPPED = {"adult", "imdb_id", "original_title", "video", "homepage"}


def literal(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        pass
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return None


def names(text):
    v = literal(text)
    if not isinstance(v, list) or not all(isinstance(x, dict) for x in v):
        return None
    out = []
    for x in v:
        n = x.get("name") or x.get("english_name")
        if isinstance(n, str) and n.strip() != "":
            out.append(n)
    return out or None


def collection(text):
    v = literal(text)
    if not isinstance(v, dict) or not v:
        return None
    n = v.get("name")
    return n if isinstance(n, str) else None


def number(text):
    if text is None:
        return None
    s = text.strip()
    if not NUMBER.fullmatch(s):
        return None
    d = float(s)
    return d if math.isfinite(d) else None


def whole(text):
    d = number(text)
    if d is None or not d.is_integer():
        return None
    return int(d)


def date(text):
    if text is None or not DATE.fullmatch(text) or text.startswith("0000"):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def placeholder(text):
    if text is None or text in PLACEHOLDERS or text.strip() == "":
        return None
    return text


def split(text):
    return text.split("|") if text else None


def typed_row(r: dict) -> dict:
    b, rv, rt = number(r["budget"]), number(r["revenue"]), whole(r["runtime"])
    out = {k: v for k, v in r.items() if k not in DROPPED and k not in ("budget", "revenue")}
    out.update({
        "belongs_to_collection": collection(r["belongs_to_collection"]),
        "genres": names(r["genres"]),
        "production_companies": names(r["production_companies"]),
        "production_countries": names(r["production_countries"]),
        "spoken_languages": names(r["spoken_languages"]),
        "cast": split(r["cast"]), "director": split(r["director"]),
        "popularity": number(r["popularity"]), "vote_average": number(r["vote_average"]),
        "vote_count": whole(r["vote_count"]), "runtime": None if rt == 0 else rt,
        "release_date": date(r["release_date"]),
        "budget_musd": None if b is None or b == 0 else b / 1_000_000,
        "revenue_musd": None if rv is None or rv == 0 else rv / 1_000_000,
        "overview": placeholder(r["overview"]), "tagline": placeholder(r["tagline"]),
        "_zero": (b == 0, rv == 0, rt == 0),
    })
    return out


def clean(rows: list[dict]):
    """(clean rows keyed by id, audit dict)."""
    typed = [typed_row(r) for r in sorted(rows, key=lambda r: r["row_seq"])]
    audit = {"rows_in": len(typed),
             "zero_budget": sum(t["_zero"][0] for t in typed),
             "zero_revenue": sum(t["_zero"][1] for t in typed),
             "zero_runtime": sum(t["_zero"][2] for t in typed)}
    first = {}
    for t in typed:
        if t["id"] is not None and t["id"] not in first:
            first[t["id"]] = t
    firsts = [t for t in first.values() if t["title"] is not None]
    audit["removed_duplicate_or_invalid"] = len(typed) - len(firsts)
    value_cols = [k for k in firsts[0] if k not in ("row_seq", "_zero")] if firsts else []
    dense = [t for t in firsts if sum(t[k] is not None for k in value_cols) >= 10]
    audit["removed_sparse"] = len(firsts) - len(dense)
    released = [t for t in dense if t["status"] == "Released"]
    audit["removed_unreleased"] = len(dense) - len(released)
    audit["rows_out"] = len(released)
    return {t["id"]: t for t in released}, audit
