-- A stratified tenth of `pool`, whose `seed` and `stage` decide the draw, and which keys only drawn rows have.
breaks AS (
    SELECT list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS edges, min(rating) AS low, max(rating) AS high
    FROM pool
),
stratified AS (
    SELECT pool.*, len([edge FOR edge IN edges IF edge > low AND edge < high AND edge < rating])::INTEGER AS stratum
    FROM pool, breaks
),
drawn AS MATERIALIZED (
    SELECT *,
           row_number() OVER (
               PARTITION BY stratum ORDER BY md5(concat_ws(':', seed, stage, user_id, movie_id, ts)), rating
           ) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held_out
    FROM stratified
),
flagged AS (
    SELECT *,
           bool_and(held_out) OVER (PARTITION BY movie_id) AS new_movie,
           bool_and(held_out) OVER (PARTITION BY user_id) AS new_user,
           bool_and(held_out) OVER (PARTITION BY years_to_rating) AS new_age,
           held_out AND NOT (new_movie OR new_user OR new_age) AS kept
    FROM drawn
)
