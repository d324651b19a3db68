"""Derived film metrics: profit, return on investment and franchise type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRANCHISE = "Franchise"
STANDALONE = "Standalone"


def profit(revenue: Column | str = "revenue_musd", budget: Column | str = "budget_musd") -> Column:
    """Revenue minus budget; null when either is null."""
    return _c(revenue) - _c(budget)


def roi(revenue: Column | str = "revenue_musd", budget: Column | str = "budget_musd") -> Column:
    """Return on investment in percent, ((r - b) / b) * 100, for positive budgets only."""
    b = _c(budget)
    return F.when(b > 0, ((_c(revenue) - b) / b) * F.lit(100.0))


def franchise_type(collection: Column | str = "belongs_to_collection") -> Column:
    """'Franchise' when the film belongs to a collection (even an empty name)."""
    return F.when(_c(collection).isNotNull(), F.lit(FRANCHISE)).otherwise(F.lit(STANDALONE))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
