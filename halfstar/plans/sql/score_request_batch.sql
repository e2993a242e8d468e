WITH $splits, $request_keys,
model_rows AS (
    SELECT *, 0 AS variant, request_id IS NULL AS is_fit, $default_lambdas
    FROM (SELECT * FROM splits WHERE split = 'train' UNION ALL BY NAME SELECT * FROM request_keys)
),
$biases
SELECT request_id, user_id, movie_id,
       (5 - list_count([b_movie, b_user, b_popularity, b_genres, b_age]))::INTEGER AS n_unseen,
       if(n_unseen = 0, scored.pred, NULL) AS pred, scored.pred AS pred_fallback
FROM scored WHERE NOT is_fit
