"""Revenue estimates: what they may depend on, and how close they come."""

import math
import os
from statistics import mean, median

from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.estimates import revenue_estimates
from marquee.sources.tables import read_table


def estimates(films):
    return {r.id: r.estimated_revenue_musd for r in revenue_estimates(films).collect()}


def test_estimates_beat_the_median_and_cover_every_film(spark, data_root):
    rows = revenue_estimates(read_table(spark, os.path.join(data_root, "sf0.1"), "film_catalogue")).collect()
    known = [r for r in rows if r.revenue_musd and r.revenue_musd > 0]
    middle = median(r.revenue_musd for r in known)
    error = mean(abs(math.log(r.estimated_revenue_musd / r.revenue_musd)) for r in known)
    assert error <= 0.85 * mean(abs(math.log(middle / r.revenue_musd)) for r in known)
    assert all(r.estimated_revenue_musd > 0 and math.isfinite(r.estimated_revenue_musd) for r in rows)


def test_own_revenue_has_no_influence(spark, data_root):
    films = read_table(spark, os.path.join(data_root, "sf0.01"), "film_catalogue")
    before = estimates(films)
    for film in sorted(before)[:2]:
        for revenue in ("1e6", "null", "-3"):
            changed = films.withColumn("revenue_musd", F.expr(f"if(id = {film}, cast({revenue} as double), revenue_musd)"))
            assert math.isclose(estimates(changed)[film], before[film], rel_tol=1e-9)


def test_few_and_empty_films(spark):
    empty = spark.createDataFrame([], schemas.FILM_CATALOGUE)
    assert estimates(empty) == {}
    # Films made up with nothing but an id and a revenue.
    bare = spark.createDataFrame([(i, float(r)) for i, r in enumerate([5, 7, 9] * 7 + [0, -1, math.nan, math.inf])],
                                 "id long, revenue_musd double")
    bare = bare.select([bare[f.name] if f.name in bare.columns else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in schemas.FILM_CATALOGUE.fields])
    assert all(5 <= e <= 9 for e in estimates(bare).values())
    assert estimates(bare.where("revenue_musd = 0")) == {21: None}
