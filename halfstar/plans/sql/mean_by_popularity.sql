WITH $enriched
SELECT num_ratings_movie, count(DISTINCT movie_id) AS n_movies, count(*) AS n, avg(rating) AS mean_rating
FROM valid GROUP BY ALL
