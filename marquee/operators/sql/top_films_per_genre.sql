-- Per genre, the 3 films with the highest revenue.
WITH e AS (
  SELECT DISTINCT id, title, revenue_musd, genre FROM (
  SELECT id, title, revenue_musd, trim(n, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS genre FROM (
    SELECT id, title, revenue_musd, unnest(string_split(genres, '|')) AS n FROM film_catalogue WHERE genres IS NOT NULL)
) WHERE genre <> '' AND revenue_musd IS NOT NULL),
r AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY revenue_musd DESC, id) AS INTEGER) AS rank,
             id, title, revenue_musd FROM e)
SELECT * FROM r WHERE rank <= 3
