WITH $final_model
SELECT user_id, movie_id, rating, ts, b_movie, b_user, b_popularity, b_genres, b_age, pred_raw, pred
FROM scored WHERE split = 'test'
