WITH $splits
SELECT user_id, movie_id, rating, ts, split FROM splits
