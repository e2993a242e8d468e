-- The eleven-column table, and its rows with a rating on the scale.
$catalog,
enriched AS (
    SELECT user_id, movie_id, rating, ts, title, genres,
           count(*) OVER (PARTITION BY movie_id) AS num_ratings_movie,
           release_year,
           DATE '1970-01-01' + floor(ts / 86400)::INTEGER AS rating_date,
           year(rating_date)::INTEGER AS rating_year,
           rating_year - release_year AS years_to_rating
    FROM ratings LEFT JOIN catalog USING (movie_id)
),
valid AS (SELECT * FROM enriched WHERE rating BETWEEN 0.5 AND 5)
