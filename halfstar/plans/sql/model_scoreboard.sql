WITH $plain_model, $lambda_curve,
ladder AS (
    SELECT range + 1 AS step,
           array_to_string(['mean', 'movie', 'user', 'popularity', 'genres', 'age'][:step], ' + ') AS features,
           sqrt(avg((rating - list_sum([mu, b_movie, b_user, b_popularity, b_genres, b_age][:range + 1])) ** 2)) AS rmse
    FROM range(6) LEFT JOIN scored ON split = 'test' GROUP BY range
),
final AS (
    WITH model_rows AS (SELECT *, 0 AS variant, split = 'train' AS is_fit, $default_lambdas FROM splits), $biases
    SELECT sqrt(avg((rating - pred) ** 2)) AS rmse FROM scored WHERE split = 'test'
)
SELECT 0::BIGINT AS step, 'Target' AS model, 'the error to beat' AS features, 0.86490::DOUBLE AS rmse
UNION ALL SELECT step, 'Base Model', features, round(rmse, 5) FROM ladder WHERE step = 1
UNION ALL SELECT step, 'Model' || (step - 1), features, rmse FROM ladder WHERE step > 1
UNION ALL SELECT 7, 'Model6', features || ', best lambda of the grid', (SELECT min(rmse) FROM curve)
          FROM ladder WHERE step = 6
UNION ALL SELECT 8, 'Final Model', features || ', lambda 4.25, clamped', (SELECT rmse FROM final)
          FROM ladder WHERE step = 6
