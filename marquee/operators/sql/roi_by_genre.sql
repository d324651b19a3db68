-- Mean ROI and entries per genre.
WITH e AS (
  SELECT trim(n, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS genre, roi_percent FROM (
    SELECT unnest(string_split(genres, '|')) AS n,
           (revenue_musd - budget_musd) / budget_musd * 100 AS roi_percent
    FROM film_catalogue WHERE genres IS NOT NULL AND budget_musd > 0 AND revenue_musd IS NOT NULL))
SELECT genre, avg(roi_percent) AS mean_roi_percent, count(*) AS movie_count, avg(roi_percent) < 0 AS negative
FROM e WHERE genre <> '' GROUP BY 1 ORDER BY 2, 1
