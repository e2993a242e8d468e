WITH $enriched
SELECT user_id, movie_id, rating, ts, num_ratings_movie, years_to_rating
FROM enriched WHERE num_ratings_movie > 4000 AND years_to_rating >= 0
