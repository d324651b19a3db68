-- The 10 films ranked by budget_musd desc, ties by id.
WITH f AS (
  SELECT id, title, release_date, budget_musd, revenue_musd,
         revenue_musd - budget_musd AS profit_musd,
         CASE WHEN budget_musd > 0 THEN (revenue_musd - budget_musd) / budget_musd * 100 END AS roi_percent,
         vote_average, vote_count, popularity
  FROM film_catalogue)
SELECT CAST(row_number() OVER (ORDER BY budget_musd DESC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE budget_musd IS NOT NULL
ORDER BY budget_musd DESC, id LIMIT 10
