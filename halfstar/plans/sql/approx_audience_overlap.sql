WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings) QUALIFY size >= 10
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
       count(*) / (any_value(a.size + b.size) - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL HAVING jaccard >= 0.3
