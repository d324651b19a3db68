-- Least-squares line of popularity on rating at 100 evenly spaced ratings.
WITH r AS (SELECT * FROM film_catalogue WHERE title IS NOT NULL AND popularity IS NOT NULL AND vote_average IS NOT NULL AND vote_count IS NOT NULL),
fit AS (SELECT count(*) AS n, min(vote_average) AS lo, max(vote_average) AS hi,
               CASE WHEN min(vote_average) <> max(vote_average) THEN regr_slope(popularity, vote_average) END AS slope,
               CASE WHEN min(vote_average) <> max(vote_average) THEN regr_intercept(popularity, vote_average) END AS intercept
        FROM r)
SELECT CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 99.0 AS rating,
       slope * (lo + p * (hi - lo) / 99.0) + intercept AS trend_popularity, slope, intercept
FROM fit, range(0, 100) t(p) WHERE n > 0
