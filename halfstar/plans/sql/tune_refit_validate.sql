WITH $splits, $lambda_curve,
fits AS (
    SELECT unnest(['train', 'development']) AS variant,
           coalesce((SELECT lam FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1), 4.25) AS lam
),
model_rows AS (
    SELECT *, split = 'train' OR (split = 'test' AND variant = 'development') AS is_fit,
           lam AS lam_movie, lam AS lam_user
    FROM splits, fits
),
$biases
SELECT variant AS fitted_on, lam, count(*) FILTER (is_fit) AS n_fit, any_value(mu) AS mu,
       sqrt(avg((rating - pred) ** 2) FILTER (split = 'validation')) AS rmse
FROM fits LEFT JOIN scored USING (variant, lam) GROUP BY ALL
