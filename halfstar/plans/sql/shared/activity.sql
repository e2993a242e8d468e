-- The number of ratings of every movie and user.
activity AS (
    SELECT 'movie' AS entity, movie_id AS entity_id, count(*) AS n FROM ratings GROUP BY movie_id
    UNION ALL SELECT 'user', user_id, count(*) FROM ratings GROUP BY user_id
)
