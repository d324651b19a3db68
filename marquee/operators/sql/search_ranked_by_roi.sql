-- Search with no filters, ranked by ROI: equals the highest-ROI ranking.
WITH f AS (
  SELECT id, title, release_date, budget_musd, revenue_musd,
         revenue_musd - budget_musd AS profit_musd,
         CASE WHEN budget_musd > 0 THEN (revenue_musd - budget_musd) / budget_musd * 100 END AS roi_percent,
         vote_average, vote_count, popularity
  FROM film_catalogue)
SELECT CAST(row_number() OVER (ORDER BY roi_percent DESC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE roi_percent IS NOT NULL AND budget_musd >= 10
ORDER BY roi_percent DESC, id LIMIT 10
