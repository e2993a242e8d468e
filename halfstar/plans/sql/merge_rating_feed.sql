WITH $feed,
candidates AS (
    SELECT user_id, movie_id, rating, ts, 'history' AS origin FROM ratings WHERE rating BETWEEN 0.5 AND 5
    UNION ALL BY NAME SELECT event_id, user_id, movie_id, rating, ts, 'feed' AS origin FROM rates
    UNION ALL BY NAME
    SELECT event_id, user_id, movie_id, ts, 'feed' AS origin FROM feed WHERE event_kind = 'retract' AND user_id IS NOT NULL
)
SELECT user_id, movie_id, rating, ts, origin FROM candidates
QUALIFY rating IS NOT NULL AND row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, origin = 'feed' DESC, event_id DESC, rating DESC
) = 1
