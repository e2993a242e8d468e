WITH $final_model,
likings AS (
    SELECT user_id, genre, sum(rating - pred_raw) / (count(*) + 4.25) AS liking
    FROM scored JOIN movie_genres USING (movie_id) WHERE is_fit GROUP BY ALL
),
mean_likings AS (
    SELECT user_id, movie_id, avg(coalesce(liking, 0)) AS mean_liking
    FROM (SELECT DISTINCT user_id, movie_id FROM splits WHERE split = 'test')
    JOIN movie_genres USING (movie_id) LEFT JOIN likings USING (user_id, genre) GROUP BY ALL
)
SELECT user_id, movie_id, rating, ts, pred_raw AS pred_base, coalesce(mean_liking, 0) AS interaction,
       least(greatest(pred_base + interaction, 0.5), 5) AS pred
FROM scored LEFT JOIN mean_likings USING (user_id, movie_id) WHERE split = 'test'
