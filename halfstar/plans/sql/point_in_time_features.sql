SELECT user_id, movie_id, rating, ts,
       count(*) OVER of_movie AS movie_prior_n, avg(rating) OVER of_movie AS movie_prior_mean,
       count(*) OVER of_user AS user_prior_n, avg(rating) OVER of_user AS user_prior_mean
FROM ratings WHERE rating BETWEEN 0.5 AND 5 AND ts IS NOT NULL
WINDOW of_movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_user AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
