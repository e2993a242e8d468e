WITH $splits,
members (dataset, split) AS (
    VALUES ('train', 'train'), ('test', 'test'), ('validation', 'validation'),
           ('development', 'train'), ('development', 'test')
)
SELECT dataset, count(user_id) AS n_rows, 11::BIGINT AS n_columns, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users, count(DISTINCT [genres]) FILTER (user_id IS NOT NULL) AS n_genres
FROM members LEFT JOIN splits USING (split) GROUP BY dataset
