WITH $enriched,
grid AS (SELECT (2 + range / 4)::DOUBLE AS lam FROM range(17)),
folded AS (SELECT *, ('0x' || md5(user_id || ':' || movie_id)[:8])::BIGINT % 5 AS fold FROM valid),
model_rows AS (
    SELECT *, 100 * range + lam AS variant, fold <> range AS is_fit, lam AS lam_movie, lam AS lam_user
    FROM folded, grid, range(5)
),
$biases,
errors AS (SELECT lam, fold, sqrt(avg((rating - pred_raw) ** 2)) AS rmse FROM scored WHERE NOT is_fit GROUP BY ALL)
SELECT lam, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse,
       mean_rmse IS NOT NULL AND row_number() OVER (ORDER BY avg(rmse), lam) = 1 AS is_best
FROM grid LEFT JOIN errors USING (lam) GROUP BY lam
