WITH $final_model,
cells AS (
    SELECT round(2 * pred) / 2 AS pred_stars, rating, count(*) AS n, avg(pred) AS mean_pred
    FROM scored WHERE split = 'validation' GROUP BY ALL
)
SELECT pred_stars, rating, n, n / sum(n) OVER (PARTITION BY pred_stars) AS share, mean_pred FROM cells
