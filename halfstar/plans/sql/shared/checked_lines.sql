-- Each rating line's values and first fault.
checked_lines AS (
    SELECT file_name,
           try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS ts,
           CASE WHEN len(f) <> 4 THEN 'bad_fields'
                WHEN NOT (regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')) THEN 'bad_id'
                WHEN NOT (regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') AND rating BETWEEN 0.5 AND 5) THEN 'bad_rating'
                WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,10}') THEN 'bad_ts' END AS fault
    FROM (SELECT file_name, [trim(field, ' ') FOR field IN string_split(line, '::')] AS f FROM rating_lines)
)
