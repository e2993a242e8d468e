WITH $catalog, $history_biases,
scores AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, any_value(mu + b_movie) AS score
    FROM residuals GROUP BY ALL
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS place,
       movie_id, title, n, mean_rating, score
FROM scores JOIN movie_genres USING (movie_id) JOIN movies USING (movie_id) QUALIFY place <= 10
