WITH $final_model
SELECT count(*) AS n_rows, count(*) FILTER (pred_raw < 0.5) AS n_below, count(*) FILTER (pred_raw > 5) AS n_above,
       sqrt(avg((rating - pred_raw) ** 2)) AS rmse_raw, sqrt(avg((rating - pred) ** 2)) AS rmse_clamped
FROM scored WHERE split = 'test'
