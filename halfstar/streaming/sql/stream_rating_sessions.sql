WITH $feed,
gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM rates WHERE NOT is_late
),
numbered AS (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM gaps)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting
