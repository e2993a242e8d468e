WITH $checked_lines
SELECT file_name, count(*) AS n_lines, count(*) FILTER (fault IS NULL) AS n_accepted,
       count(*) FILTER (fault = 'bad_fields') AS bad_fields, count(*) FILTER (fault = 'bad_id') AS bad_id,
       count(*) FILTER (fault = 'bad_rating') AS bad_rating, count(*) FILTER (fault = 'bad_ts') AS bad_ts,
       n_accepted - count(DISTINCT (user_id, movie_id, rating, ts)) FILTER (fault IS NULL) AS n_repeats
FROM checked_lines GROUP BY file_name
