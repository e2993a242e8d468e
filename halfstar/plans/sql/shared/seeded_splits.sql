-- The rows of `seeded` with their `split`.
first_stage AS MATERIALIZED (WITH pool AS (SELECT *, 1 AS stage FROM seeded), $draw SELECT * FROM flagged),
second_stage AS MATERIALIZED (
    WITH pool AS (
        SELECT * EXCLUDE (stratum, held_out, new_movie, new_user, new_age, kept) REPLACE (2 AS stage)
        FROM first_stage WHERE NOT kept
    ), $draw
    SELECT * FROM flagged
),
splits AS MATERIALIZED (
    SELECT * EXCLUDE (title, stage, stratum, held_out, new_movie, new_user, new_age, kept)
    FROM (
        SELECT *, 'validation' AS split FROM first_stage WHERE kept
        UNION ALL SELECT *, if(kept, 'test', 'train') FROM second_stage
    )
)
