-- The 10 collections with the highest total revenue.
WITH g AS (
  SELECT belongs_to_collection AS franchise, count(*) AS movie_count,
         coalesce(sum(budget_musd), 0) AS total_budget_musd, avg(budget_musd) AS mean_budget_musd,
         coalesce(sum(revenue_musd), 0) AS total_revenue_musd, avg(revenue_musd) AS mean_revenue_musd,
         avg(vote_average) AS mean_rating
  FROM film_catalogue WHERE belongs_to_collection IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_revenue_musd DESC, franchise) AS INTEGER) AS rank, franchise, movie_count,
       round_even(total_budget_musd * 100, 0) / 100 AS total_budget_musd, round_even(mean_budget_musd * 100, 0) / 100 AS mean_budget_musd,
       round_even(total_revenue_musd * 100, 0) / 100 AS total_revenue_musd, round_even(mean_revenue_musd * 100, 0) / 100 AS mean_revenue_musd,
       round_even(mean_rating * 100, 0) / 100 AS mean_rating
FROM g ORDER BY total_revenue_musd DESC, franchise LIMIT 10
