"""Estimates of a film's revenue from its other catalogue values."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Figures whose logarithm is used, and those whose squared logarithm is used as well.
_FIGURES = ("budget_musd", "vote_count", "popularity", "runtime", "vote_average", "cast_size", "crew_size")
_CURVED = ("budget_musd", "vote_count", "popularity")


def _features() -> list[Column]:
    """A constant, then what is known of a film; unknown figures have a place of their own."""
    out = [F.lit(1.0)]
    for name in _FIGURES:
        value = F.nanvl(F.col(name).cast("double"), F.lit(0.0))
        known = F.coalesce((value > 0) & (value < float("inf")), F.lit(False))
        size = F.when(known, F.log1p(value)).otherwise(0.0)
        out += [size, (~known).cast("double")]
        if name in _CURVED:
            out.append(size * size)
    year = F.year("release_date")
    return [*out, F.coalesce((year - 2000) / 10, F.lit(0.0)), year.isNull().cast("double"),
            F.col("belongs_to_collection").isNotNull().cast("double")]


def revenue_estimates(films: DataFrame, folds: int = 10, ridge: float = 1.0) -> DataFrame:
    """``id``, ``revenue_musd`` and ``estimated_revenue_musd`` of every film.

    A linear model of the logarithm of revenue, learned from films with a positive revenue.  Films
    are dealt to ``folds`` by id, and each fold is estimated by a model of the others, so a film's
    revenue never reaches its own estimate.  One pass over the films sums up what all models need;
    what is solved afterwards is as small as the list of features.  Estimates stay within the
    revenues learned from.  They are null if no other fold holds a revenue.
    """
    rows = films.select("id", "revenue_musd", F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int").alias("fold"),
                        F.array(*_features()).alias("x"))
    revenue = F.nanvl("revenue_musd", F.lit(0.0))
    known = rows.where((revenue > 0) & (revenue < float("inf"))).withColumn("y", F.log("revenue_musd"))
    both = F.concat("x", F.array("y"))
    products = array_to_vector(F.flatten(F.transform(both, lambda a: F.transform(both, lambda b: a * b))))
    sums = known.groupBy("fold").agg(vector_to_array(Summarizer.sum(products)).alias("products"),
                                     F.min("y").alias("low"), F.max("y").alias("high")).collect()
    models = []
    for fold in range(folds):
        others = [s for s in sums if s.fold != fold]
        if others:
            total = np.sum([s.products for s in others], axis=0)
            size = int(np.sqrt(len(total)))
            models.append((fold, _solve(total.reshape(size, size), ridge), min(s.low for s in others), max(s.high for s in others)))
    weights = films.sparkSession.createDataFrame(models, "fold int, weights array<double>, low double, high double")
    expected = F.aggregate(F.zip_with("x", "weights", lambda a, b: a * b), F.lit(0.0), lambda total, part: total + part)
    return rows.join(F.broadcast(weights), "fold", "left").select(
        "id", "revenue_musd", F.when(F.col("low").isNotNull(), F.exp(F.greatest("low", F.least("high", expected))))
        .alias("estimated_revenue_musd"))


def _solve(products: np.ndarray, ridge: float) -> list[float]:
    """Weights from sums of products of all features and, last, the target; the first feature is 1."""
    n, mean = products[0, 0], products[0] / products[0, 0]
    spread = products - n * np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread) / n, 0))
    used = np.flatnonzero(scale[:-1] > 1e-6)
    inner = spread[np.ix_(used, used)] / np.outer(scale[used], scale[used])
    weights = np.zeros(len(products) - 1)
    weights[used] = np.linalg.solve(inner + ridge * np.eye(len(used)), spread[used, -1] / scale[used]) / scale[used]
    weights[0] = mean[-1] - mean[:-1] @ weights
    return weights.tolist()
