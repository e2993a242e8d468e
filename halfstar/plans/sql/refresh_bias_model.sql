WITH $feed,
extended AS (SELECT user_id, movie_id, rating, ts FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM rates),
before AS (WITH $enriched SELECT *, 'old' AS variant FROM valid),
after AS (WITH ratings AS (SELECT * FROM extended), $enriched SELECT *, 'new' AS variant FROM valid),
model_rows AS (SELECT *, true AS is_fit, $default_lambdas FROM (SELECT * FROM before UNION ALL SELECT * FROM after)),
$biases
SELECT effect, effect_key,
       coalesce(max(n) FILTER (variant = 'old'), 0) AS n_old, max(bias) FILTER (variant = 'old') AS bias_old,
       coalesce(max(n) FILTER (variant = 'new'), 0) AS n_new, max(bias) FILTER (variant = 'new') AS bias_new
FROM (SELECT * FROM listing UNION ALL BY NAME SELECT 'mu' AS effect) GROUP BY ALL
