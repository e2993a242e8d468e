WITH $final_model,
train AS (SELECT * FROM with_movie WHERE is_fit),
rankers AS (SELECT unnest(['bias', 'popularity']) AS ranker),
ranked AS (
    SELECT ranker, movie_id,
           row_number() OVER (PARTITION BY ranker ORDER BY if(ranker = 'bias', round(bias, 9), n) DESC, movie_id) AS standing
    FROM (SELECT movie_id, any_value(b_movie) AS bias, count(*) AS n FROM train GROUP BY ALL), rankers
),
relevant AS (
    SELECT DISTINCT user_id, movie_id, 1 AS hit
    FROM splits ANTI JOIN train USING (user_id, movie_id) WHERE split = 'validation' AND rating >= 4
),
users AS (
    SELECT user_id, n_train, count(*) AS n_relevant
    FROM relevant JOIN (SELECT user_id, count(*) AS n_train FROM train GROUP BY ALL) USING (user_id) GROUP BY ALL
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY ranker, user_id ORDER BY standing) AS place
    FROM (SELECT * FROM users JOIN ranked ON standing <= n_train + 10) ANTI JOIN train USING (user_id, movie_id)
    QUALIFY place <= 10
),
per_user AS (
    SELECT ranker, user_id, n_relevant, count(hit) AS hits, coalesce(sum(hit / log2(place + 1)), 0) AS gain
    FROM lists LEFT JOIN relevant USING (user_id, movie_id) GROUP BY ALL
)
SELECT ranker, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10, avg(hits / n_relevant) AS recall_at_10,
       avg(gain / list_sum([1 / log2(p + 2) FOR p IN range(least(10, n_relevant))])) AS ndcg_at_10,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE lists.ranker = rankers.ranker) AS n_movies_listed
FROM rankers LEFT JOIN per_user USING (ranker) GROUP BY ranker
