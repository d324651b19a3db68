-- The comparison's four means as one row per type and metric.
WITH w AS (
WITH t AS (
  SELECT CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS type,
         revenue_musd, budget_musd, popularity, vote_average,
         CASE WHEN budget_musd > 0 THEN (revenue_musd - budget_musd) / budget_musd * 100 END AS roi_percent
  FROM film_catalogue)
SELECT type, round_even(avg(revenue_musd) * 100, 0) / 100 AS revenue_musd, round_even(median(roi_percent) * 100, 0) / 100 AS roi_percent,
       round_even(avg(budget_musd) * 100, 0) / 100 AS budget_musd, round_even(avg(popularity) * 100, 0) / 100 AS popularity,
       round_even(avg(vote_average) * 100, 0) / 100 AS vote_average, count(*) AS movie_count
FROM t GROUP BY type)
SELECT type, 'revenue_musd' AS metric, revenue_musd AS value FROM w
UNION ALL SELECT type, 'budget_musd', budget_musd FROM w
UNION ALL SELECT type, 'popularity', popularity FROM w
UNION ALL SELECT type, 'vote_average', vote_average FROM w
