WITH $splits, $lambda_curve
SELECT lam, rmse, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, lam) = 1 AS is_best FROM curve
