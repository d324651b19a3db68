-- Per production country: films, budget and revenue totals, mean rating.
WITH e AS (
  SELECT budget_musd, revenue_musd, vote_average, trim(n, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS country FROM (
    SELECT budget_musd, revenue_musd, vote_average, unnest(string_split(production_countries, '|')) AS n FROM film_catalogue WHERE production_countries IS NOT NULL)
)
SELECT country, count(*) AS movie_count, coalesce(sum(budget_musd), 0) AS total_budget_musd,
       coalesce(sum(revenue_musd), 0) AS total_revenue_musd, avg(vote_average) AS mean_rating
FROM e WHERE country <> '' GROUP BY 1
