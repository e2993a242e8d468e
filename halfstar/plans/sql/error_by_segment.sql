WITH $final_model,
counted AS (SELECT *, count(*) FILTER (is_fit) OVER (PARTITION BY user_id) AS n_train FROM scored),
segmented AS (
    SELECT pred - rating AS miss,
           unnest(['movie', 'genres', 'age', 'year', 'activity']) AS dimension,
           unnest([movie_id::VARCHAR, genres, years_to_rating::VARCHAR, rating_year::VARCHAR,
                   (10 ** floor(log10(n_train)))::BIGINT::VARCHAR]) AS segment
    FROM counted WHERE split = 'validation'
)
SELECT dimension, segment, count(*) AS n, avg(miss) AS mean_error, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM segmented GROUP BY ALL
