WITH $splits,
candidates AS (
    SELECT DISTINCT movie_id, genres, num_ratings_movie, 2024 - release_year AS years_to_rating
    FROM splits WHERE split = 'train'
),
model_rows AS (
    SELECT *, 0 AS variant, user_id IS NOT NULL AS is_fit, $default_lambdas
    FROM (SELECT * FROM splits WHERE split = 'train' UNION ALL BY NAME SELECT * FROM candidates)
),
$biases,
ranked AS (
    SELECT movie_id, pred_raw, row_number() OVER (ORDER BY round(pred_raw - mu, 9) DESC, movie_id) AS standing
    FROM scored WHERE NOT is_fit
),
users AS (
    SELECT user_id, any_value(b_user) AS b_user, any_value(n_rated) AS n_rated
    FROM scored JOIN (SELECT user_id, count(*) AS n_rated FROM ratings GROUP BY ALL) USING (user_id) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY standing)::INTEGER AS place, movie_id,
       least(greatest(pred_raw + b_user, 0.5), 5) AS pred
FROM (SELECT * FROM users JOIN ranked ON standing <= n_rated + 10) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY place <= 10
