WITH $final_model
SELECT count(*) AS n_rows, count(*) - count(b_movie + b_user + b_popularity + b_genres + b_age) AS n_missing,
       if(n_missing = 0, sqrt(avg((rating - pred) ** 2)), NULL) AS rmse, rmse < 0.86490 AS meets_target
FROM scored WHERE split = 'validation'
