-- All twelve rankings, labelled by category.
WITH f AS (
  SELECT id, title, release_date, budget_musd, revenue_musd,
         revenue_musd - budget_musd AS profit_musd,
         CASE WHEN budget_musd > 0 THEN (revenue_musd - budget_musd) / budget_musd * 100 END AS roi_percent,
         vote_average, vote_count, popularity
  FROM film_catalogue)
SELECT 'highest_revenue' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY revenue_musd DESC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE revenue_musd IS NOT NULL
ORDER BY revenue_musd DESC, id LIMIT 10
)
UNION ALL
SELECT 'lowest_revenue' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY revenue_musd ASC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE revenue_musd IS NOT NULL AND revenue_musd > 0
ORDER BY revenue_musd ASC, id LIMIT 10
)
UNION ALL
SELECT 'highest_budget' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY budget_musd DESC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE budget_musd IS NOT NULL
ORDER BY budget_musd DESC, id LIMIT 10
)
UNION ALL
SELECT 'lowest_budget' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY budget_musd ASC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE budget_musd IS NOT NULL AND budget_musd > 0
ORDER BY budget_musd ASC, id LIMIT 10
)
UNION ALL
SELECT 'highest_profit' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY profit_musd DESC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE profit_musd IS NOT NULL
ORDER BY profit_musd DESC, id LIMIT 10
)
UNION ALL
SELECT 'lowest_profit' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY profit_musd ASC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE profit_musd IS NOT NULL
ORDER BY profit_musd ASC, id LIMIT 10
)
UNION ALL
SELECT 'highest_roi' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY roi_percent DESC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE roi_percent IS NOT NULL AND budget_musd >= 10
ORDER BY roi_percent DESC, id LIMIT 10
)
UNION ALL
SELECT 'lowest_roi' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY roi_percent ASC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE roi_percent IS NOT NULL AND budget_musd >= 10
ORDER BY roi_percent ASC, id LIMIT 10
)
UNION ALL
SELECT 'most_voted' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY vote_count DESC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE vote_count IS NOT NULL
ORDER BY vote_count DESC, id LIMIT 10
)
UNION ALL
SELECT 'highest_rated' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY vote_average DESC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE vote_average IS NOT NULL AND vote_count >= 10
ORDER BY vote_average DESC, id LIMIT 10
)
UNION ALL
SELECT 'lowest_rated' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY vote_average ASC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE vote_average IS NOT NULL AND vote_count >= 10
ORDER BY vote_average ASC, id LIMIT 10
)
UNION ALL
SELECT 'most_popular' AS category, * FROM (
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, id) AS INTEGER) AS rank, id, title, release_date, budget_musd, revenue_musd, profit_musd, roi_percent, vote_average, vote_count, popularity
FROM f WHERE popularity IS NOT NULL
ORDER BY popularity DESC, id LIMIT 10
)
