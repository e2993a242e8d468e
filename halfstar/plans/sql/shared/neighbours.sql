-- Each movie's twenty most similar movies.
$history_biases,
cells AS (SELECT user_id, movie_id, avg(residual) AS residual FROM residuals GROUP BY ALL),
similarities AS (
    SELECT x.movie_id, y.movie_id AS neighbour_id, count(*) AS n_common,
           sum(x.residual * y.residual) / nullif(sqrt(sum(x.residual ** 2) * sum(y.residual ** 2)), 0) AS similarity
    FROM cells x JOIN cells y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
    GROUP BY ALL
),
neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS place
    FROM similarities WHERE n_common >= 5 AND similarity > 0 QUALIFY place <= 20
)
