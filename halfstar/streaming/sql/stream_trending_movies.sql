WITH $feed,
windows AS (
    SELECT rating_date - range::INTEGER AS window_start, movie_id, count(*) AS n, avg(rating) AS mean_rating
    FROM rates, range(7) WHERE NOT is_late GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, movie_id)::INTEGER AS place,
       movie_id, n, mean_rating
FROM windows QUALIFY place <= 10
