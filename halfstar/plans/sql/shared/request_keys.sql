-- Each request with the keys that the model looks up, given `catalog`.
request_keys AS (
    SELECT request_id, user_id, movie_id, genres, coalesce(n, 0) AS num_ratings_movie,
           year(make_timestamp(ts * 1000000))::INTEGER - release_year AS years_to_rating
    FROM score_requests
    LEFT JOIN catalog USING (movie_id)
    LEFT JOIN (SELECT movie_id, count(*) AS n FROM ratings GROUP BY ALL) USING (movie_id)
)
