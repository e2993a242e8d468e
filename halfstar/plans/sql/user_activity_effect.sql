WITH $final_model,
counted AS (
    SELECT *, rating - pred_raw AS residual
    FROM scored JOIN (SELECT user_id, count(*) AS num_ratings_user FROM ratings GROUP BY ALL) USING (user_id)
),
effect AS (
    SELECT num_ratings_user, count(*) AS n_train, sum(residual) / (count(*) + 4.25) AS bias
    FROM counted WHERE is_fit GROUP BY ALL
)
SELECT num_ratings_user, n_train, bias, count(residual) AS n_test,
       sqrt(avg(residual ** 2)) AS rmse_before, sqrt(avg((residual - bias) ** 2)) AS rmse_after
FROM effect LEFT JOIN (SELECT * FROM counted WHERE split = 'test') USING (num_ratings_user) GROUP BY ALL
