WITH marked AS (
    SELECT *, if(rating BETWEEN 0.5 AND 5, rating, NULL) AS usable, avg(usable) OVER () AS mu FROM ratings
)
SELECT movie_id, count(*) AS num_ratings_movie, count(usable) AS n_valid, avg(usable) AS mean_rating,
       coalesce(sum(usable - mu) / (count(usable) + 4.25), 0) AS bias, max(ts) AS last_ts
FROM marked GROUP BY movie_id
