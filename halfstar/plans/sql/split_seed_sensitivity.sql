WITH $enriched,
model_rows AS (
    SELECT *, seed AS variant, split = 'train' AS is_fit, $default_lambdas
    FROM (
        (WITH seeded AS (SELECT *, 1 AS seed FROM valid), $seeded_splits SELECT * FROM splits)
        UNION ALL (WITH seeded AS (SELECT *, 2 AS seed FROM valid), $seeded_splits SELECT * FROM splits)
        UNION ALL (WITH seeded AS (SELECT *, 3 AS seed FROM valid), $seeded_splits SELECT * FROM splits)
    )
),
$biases
SELECT seed, count(*) FILTER (is_fit) AS n_train, count(*) FILTER (split = 'validation') AS n_validation,
       sqrt(avg((rating - pred) ** 2) FILTER (split = 'validation')) AS rmse, rmse < 0.86490 AS meets_target
FROM (VALUES (1), (2), (3)) AS seeds (seed) LEFT JOIN scored USING (seed) GROUP BY seed
