WITH $history_biases,
yearly AS (
    SELECT movie_id, year(make_timestamp(ts * 1000000))::INTEGER AS rating_year, count(*) AS n,
           sum(residual) / (count(*) + 4.25) AS drift
    FROM residuals WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT *, drift - lag(drift) OVER (PARTITION BY movie_id ORDER BY rating_year) AS drift_change FROM yearly
