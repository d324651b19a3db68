-- Per original language: films, mean rating, total revenue, median ROI.
SELECT original_language, count(*) AS movie_count, avg(vote_average) AS mean_rating,
       coalesce(sum(revenue_musd), 0) AS total_revenue_musd,
       median(CASE WHEN budget_musd > 0 THEN (revenue_musd - budget_musd) / budget_musd * 100 END) AS median_roi_percent
FROM film_catalogue GROUP BY 1
