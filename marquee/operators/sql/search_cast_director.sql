-- Films with the preset actor and director, shortest first.
SELECT CAST(row_number() OVER (ORDER BY runtime ASC NULLS LAST, id) AS INTEGER) AS position, id, title, tagline, release_date, genres, belongs_to_collection, original_language, budget_musd, revenue_musd, production_companies, production_countries, vote_count, vote_average, popularity, runtime, overview, spoken_languages, poster_path, "cast", cast_size, director, crew_size, backdrop_path, origin_country
FROM film_catalogue WHERE coalesce(regexp_matches("cast", '(?i)Teodor Vashkenri'), false) AND coalesce(regexp_matches(director, '(?i)Marisol Quenvar'), false)
ORDER BY runtime ASC NULLS LAST, id
