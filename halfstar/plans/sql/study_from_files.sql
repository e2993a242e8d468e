WITH $checked_lines, $parsed_movies,
ratings AS (SELECT user_id, movie_id, rating, ts FROM checked_lines WHERE fault IS NULL),
movies AS (SELECT * FROM delivered_movies),
$final_model
SELECT (SELECT count(*) FROM checked_lines) AS n_lines, (SELECT count(fault) FROM checked_lines) AS n_rejected,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       count(*) FILTER (split = 'validation') AS n_validation, any_value(mu) AS mu,
       sqrt(avg((rating - pred) ** 2) FILTER (split = 'validation')) AS rmse, rmse < 0.86490 AS meets_target
FROM scored
