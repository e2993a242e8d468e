WITH $final_model,
levelled AS (
    SELECT *,
           rpad('1', length((count(*) FILTER (is_fit) OVER by_user)::VARCHAR)::INT, '0')::BIGINT AS user_level,
           rpad('1', length((count(*) FILTER (is_fit) OVER by_movie)::VARCHAR)::INT, '0')::BIGINT AS movie_level
    FROM scored WINDOW by_user AS (PARTITION BY user_id), by_movie AS (PARTITION BY movie_id)
),
margins AS (
    SELECT user_level, movie_level, list_sort(list(abs(pred - rating)))[ceil(9 * (count(*) + 1) / 10)::BIGINT] AS width
    FROM levelled WHERE split = 'test' GROUP BY ALL
)
SELECT user_id, movie_id, rating, ts, user_level, movie_level, pred, coalesce(width, 4.5) AS margin,
       greatest(pred - margin, 0.5) AS low, least(pred + margin, 5) AS high
FROM levelled LEFT JOIN margins USING (user_level, movie_level) WHERE split = 'validation'
