-- Per release year, films with date, budget and revenue.
SELECT CAST(year(release_date) AS INTEGER) AS year, avg(budget_musd) AS avg_budget, sum(budget_musd) AS total_budget, avg(revenue_musd) AS avg_revenue, sum(revenue_musd) AS total_revenue
FROM film_catalogue WHERE release_date IS NOT NULL AND budget_musd IS NOT NULL AND revenue_musd IS NOT NULL GROUP BY 1 ORDER BY 1
