-- Films with popularity, rating and votes, and a vote-scaled marker size.
SELECT id, title, popularity, vote_average, vote_count,
       CASE WHEN max(vote_count) OVER () <> 0 THEN CAST(vote_count AS DOUBLE) / max(vote_count) OVER () * 300 + 50 END AS marker_size
FROM film_catalogue WHERE title IS NOT NULL AND popularity IS NOT NULL AND vote_average IS NOT NULL AND vote_count IS NOT NULL
