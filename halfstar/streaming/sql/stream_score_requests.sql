WITH $enriched, $request_keys,
model_rows AS (
    SELECT *, 0 AS variant, request_id IS NULL AS is_fit, $default_lambdas
    FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM request_keys)
),
$biases
SELECT request_id, b_user IS NOT NULL AS known_user, b_movie IS NOT NULL AS known_movie, pred FROM scored WHERE NOT is_fit
