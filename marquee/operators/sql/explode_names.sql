-- One row per non-blank name of each list column, with its 1-based place.
WITH s AS (
    SELECT id, 'genres' AS attribute, string_split("genres", '|') AS l FROM film_catalogue WHERE "genres" IS NOT NULL
    UNION ALL SELECT id, 'production_companies' AS attribute, string_split("production_companies", '|') AS l FROM film_catalogue WHERE "production_companies" IS NOT NULL
    UNION ALL SELECT id, 'production_countries' AS attribute, string_split("production_countries", '|') AS l FROM film_catalogue WHERE "production_countries" IS NOT NULL
    UNION ALL SELECT id, 'spoken_languages' AS attribute, string_split("spoken_languages", '|') AS l FROM film_catalogue WHERE "spoken_languages" IS NOT NULL
    UNION ALL SELECT id, 'cast' AS attribute, string_split("cast", '|') AS l FROM film_catalogue WHERE "cast" IS NOT NULL
    UNION ALL SELECT id, 'director' AS attribute, string_split("director", '|') AS l FROM film_catalogue WHERE "director" IS NOT NULL),
i AS (SELECT id, attribute, l, unnest(range(1, len(l) + 1)) AS i FROM s)
SELECT id, attribute, CAST(i AS INTEGER) AS position, trim(l[i], chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS name FROM i WHERE trim(l[i], chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''
