WITH $splits,
amounts AS (SELECT unnest([1, 2, 4.25, 8, 16])::DOUBLE AS amount),
grid AS (SELECT a.amount AS lam_movie, b.amount AS lam_user FROM amounts a, amounts b),
model_rows AS (SELECT *, 100 * lam_movie + lam_user AS variant, split = 'train' AS is_fit, 4.25 AS lam FROM splits, grid),
$biases,
errors AS (
    SELECT lam_movie, lam_user, sqrt(avg((rating - pred_raw) ** 2)) AS rmse FROM scored WHERE split = 'test' GROUP BY ALL
)
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, lam_movie, lam_user) = 1 AS is_best
FROM grid LEFT JOIN errors USING (lam_movie, lam_user)
