WITH $checked_lines
SELECT user_id, movie_id, rating, ts FROM checked_lines WHERE fault IS NULL
