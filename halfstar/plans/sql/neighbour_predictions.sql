WITH $neighbours,
evidence AS (
    SELECT request_id, count(*) AS n, sum(similarity * residual) / (1 + sum(similarity)) AS shift
    FROM score_requests r JOIN neighbours USING (movie_id)
    JOIN cells ON cells.user_id = r.user_id AND cells.movie_id = neighbour_id
    GROUP BY ALL
)
SELECT request_id, mu + coalesce(b_movie, 0) + coalesce(b_user, 0) AS pred_base, coalesce(n, 0)::INTEGER AS n_neighbours,
       if(mu IS NULL, NULL, least(greatest(pred_base + coalesce(shift, 0), 0.5), 5)) AS pred
FROM score_requests LEFT JOIN movie_biases USING (movie_id) LEFT JOIN user_biases USING (user_id)
LEFT JOIN evidence USING (request_id), overall
