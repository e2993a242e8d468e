WITH pool AS (SELECT *, 1 AS seed, 1 AS stage FROM ratings WHERE rating BETWEEN 0.5 AND 5), $draw
SELECT user_id, movie_id, rating, ts, stratum, held_out FROM drawn
