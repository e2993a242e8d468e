WITH $enriched,
counts AS (
    SELECT count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (rating NOT BETWEEN 0.5 AND 5) AS off_scale,
           count(*) FILTER (rating BETWEEN 0.5 AND 5 AND 2 * rating <> floor(2 * rating)) AS off_grid,
           count(*) FILTER (ts IS NULL) AS null_ts,
           count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS exact_repeat,
           count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair,
           count(*) FILTER (NOT known) AS unknown_movie,
           count(*) FILTER (known AND coalesce(genres, '') = '') AS no_genres,
           count(*) FILTER (known AND release_year IS NULL) AS no_release_year,
           count(*) FILTER (rating_year < release_year) AS before_release
    FROM (SELECT *, movie_id IN (SELECT movie_id FROM movies) AS known FROM enriched)
)
SELECT check_name, n, n / (SELECT nullif(count(*), 0) FROM ratings) AS share
FROM counts UNPIVOT (n FOR check_name IN (COLUMNS(*)))
