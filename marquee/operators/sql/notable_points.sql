-- Labels for the top 3 points of the budget and rating charts.
(SELECT 'revenue_vs_budget' AS chart, CAST(row_number() OVER (ORDER BY revenue_musd DESC, id) AS INTEGER) AS place, id,
        substr(title, 1, 20) AS label, budget_musd AS x, revenue_musd AS y
 FROM film_catalogue WHERE title IS NOT NULL AND budget_musd IS NOT NULL AND revenue_musd IS NOT NULL
 ORDER BY revenue_musd DESC, id LIMIT 3)
UNION ALL
(SELECT 'popularity_vs_rating', CAST(row_number() OVER (ORDER BY popularity DESC, id) AS INTEGER), id,
        substr(title, 1, 20), vote_average, popularity
 FROM film_catalogue WHERE title IS NOT NULL AND popularity IS NOT NULL AND vote_average IS NOT NULL AND vote_count IS NOT NULL
 ORDER BY popularity DESC, id LIMIT 3)
