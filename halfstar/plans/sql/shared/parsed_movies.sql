-- Each movie line's three fields, and the last line of each id.
parsed_movies AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN trim(f[1])::BIGINT END AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines)
),
delivered_movies AS (
    SELECT movie_id, title, genres FROM parsed_movies WHERE movie_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id)
)
