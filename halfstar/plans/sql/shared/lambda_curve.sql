-- The test error at each lambda of the grid, given `splits`.
grid AS (SELECT (2 + range / 4)::DOUBLE AS lam FROM range(17)),
curve AS MATERIALIZED (
    WITH model_rows AS (
        SELECT *, lam AS variant, split = 'train' AS is_fit, lam AS lam_movie, lam AS lam_user FROM splits, grid
    ), $biases
    SELECT lam, sqrt(avg((rating - pred_raw) ** 2)) AS rmse
    FROM grid LEFT JOIN (SELECT * FROM scored WHERE split = 'test') USING (lam) GROUP BY lam
)
