WITH $splits,
development AS (SELECT * FROM splits WHERE split <> 'validation'),
means AS (
    SELECT 'popularity' AS subject, num_ratings_movie AS x, avg(rating) AS y FROM development GROUP BY x
    UNION ALL
    SELECT 'age', years_to_rating AS x, avg(rating) FROM development
    WHERE num_ratings_movie > 4000 AND years_to_rating >= 0 GROUP BY x
),
correlations AS (SELECT subject, corr(x, y) AS r FROM means GROUP BY ALL HAVING count(*) >= 3 AND min(y) < max(y))
SELECT count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
       count(DISTINCT [genres]) AS n_genres, avg(rating) AS mean_rating,
       (SELECT rating FROM development GROUP BY ALL ORDER BY count(*) DESC, rating LIMIT 1) AS modal_rating,
       (SELECT r FROM correlations WHERE subject = 'popularity') AS r_popularity,
       (SELECT r FROM correlations WHERE subject = 'age') AS r_age
FROM development
