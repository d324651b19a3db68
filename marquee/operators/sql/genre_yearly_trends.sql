-- Per release year and genre.
WITH e AS (
  SELECT DISTINCT id, year, budget_musd, revenue_musd, genre FROM (
    SELECT id, CAST(year(release_date) AS INTEGER) AS year, budget_musd, revenue_musd,
           trim(n, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS genre
    FROM (SELECT *, unnest(string_split(genres, '|')) AS n FROM film_catalogue WHERE genres IS NOT NULL AND release_date IS NOT NULL AND budget_musd IS NOT NULL AND revenue_musd IS NOT NULL))
  WHERE genre <> '')
SELECT year, genre, count(*) AS movie_count, avg(budget_musd) AS avg_budget, sum(budget_musd) AS total_budget, avg(revenue_musd) AS avg_revenue, sum(revenue_musd) AS total_revenue FROM e GROUP BY 1, 2
