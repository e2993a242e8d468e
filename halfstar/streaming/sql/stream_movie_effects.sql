WITH $feed,
standing AS (
    SELECT * FROM feed
    WHERE user_id IS NOT NULL AND (event_kind = 'retract' OR event_id IN (SELECT event_id FROM rates))
    QUALIFY event_kind = 'rate' AND row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
       sum(rating - (SELECT avg(rating) FROM standing)) / (count(*) + 4.25) AS bias
FROM standing GROUP BY movie_id
