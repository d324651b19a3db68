-- The 10 actors with the highest total revenue of their films.
WITH e AS (
  SELECT revenue_musd, vote_average, trim(n, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS actor FROM (
    SELECT revenue_musd, vote_average, unnest(string_split("cast", '|')) AS n FROM film_catalogue WHERE "cast" IS NOT NULL)
), g AS (
  SELECT actor, count(*) AS movie_count, coalesce(sum(revenue_musd), 0) AS total_revenue_musd,
         avg(vote_average) AS mean_rating
  FROM e WHERE actor <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_revenue_musd DESC, actor) AS INTEGER) AS rank, actor, movie_count,
       round_even(total_revenue_musd * 100, 0) / 100 AS total_revenue_musd, round_even(mean_rating * 100, 0) / 100 AS mean_rating
FROM g ORDER BY total_revenue_musd DESC, actor LIMIT 10
