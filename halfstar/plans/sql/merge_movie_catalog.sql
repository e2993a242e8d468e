WITH $parsed_movies
SELECT movie_id, coalesce(delivered.title, movies.title) AS title, coalesce(delivered.genres, movies.genres) AS genres,
       CASE WHEN movies.movie_id IS NULL THEN 'inserted'
            WHEN delivered.movie_id IS NULL THEN 'kept'
            WHEN delivered.title = movies.title AND delivered.genres = movies.genres THEN 'unchanged'
            ELSE 'updated' END AS status,
       if(status IN ('inserted', 'updated'), coalesce(n, 0), 0) AS n_ratings_affected
FROM movies FULL JOIN delivered_movies delivered USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS n FROM ratings GROUP BY ALL) USING (movie_id)
