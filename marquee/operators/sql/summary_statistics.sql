-- One-row overview of the catalogue.
SELECT count(*) AS total_movies,
       CASE WHEN min(release_date) IS NOT NULL THEN strftime(min(release_date), '%Y-%m-%d 00:00:00') || ' to ' || strftime(max(release_date), '%Y-%m-%d 00:00:00') END AS date_range,
       coalesce(sum(revenue_musd), 0) AS total_revenue_musd, coalesce(sum(budget_musd), 0) AS total_budget_musd,
       avg(revenue_musd) AS avg_revenue_musd, avg(budget_musd) AS avg_budget_musd,
       avg(vote_average) AS avg_rating, avg(popularity) AS avg_popularity,
       (SELECT count(DISTINCT g) FROM (SELECT unnest(string_split(genres, '|')) AS g FROM film_catalogue WHERE genres IS NOT NULL)) AS unique_genres,
       count(belongs_to_collection) AS franchise_movies, count(*) - count(belongs_to_collection) AS standalone_movies
FROM film_catalogue
