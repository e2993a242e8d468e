WITH $splits
SELECT stage, user_id, movie_id, rating, ts, years_to_rating, new_movie, new_user, new_age
FROM (SELECT * FROM first_stage UNION ALL SELECT * FROM second_stage) WHERE held_out AND NOT kept
