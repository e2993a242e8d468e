-- Movie and user biases of all valid ratings, and each rating's residual.
usable AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5),
overall AS (SELECT avg(rating) AS mu FROM usable),
movie_biases AS (SELECT movie_id, sum(rating - mu) / (count(*) + 4.25) AS b_movie FROM usable, overall GROUP BY ALL),
user_biases AS (
    SELECT user_id, sum(rating - mu - b_movie) / (count(*) + 4.25) AS b_user
    FROM usable JOIN movie_biases USING (movie_id), overall GROUP BY ALL
),
residuals AS (
    SELECT *, rating - mu - b_movie - b_user AS residual
    FROM usable JOIN movie_biases USING (movie_id) JOIN user_biases USING (user_id), overall
)
