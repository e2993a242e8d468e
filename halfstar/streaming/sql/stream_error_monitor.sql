WITH $feed, $history_biases,
misses AS (
    SELECT *, if(mu IS NULL, NULL, least(greatest(mu + coalesce(b_movie, 0) + coalesce(b_user, 0), 0.5), 5)) - rating AS miss
    FROM rates LEFT JOIN movie_biases USING (movie_id) LEFT JOIN user_biases USING (user_id), overall
)
SELECT rating_date, count(*) AS n, count(*) - count(b_user) AS n_new_user, avg(miss) AS mean_error,
       sqrt(avg(miss ** 2)) AS rmse, rmse < 0.86490 AS meets_target
FROM misses GROUP BY rating_date
