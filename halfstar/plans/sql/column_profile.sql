WITH $enriched,
types (column_name, data_type) AS (
    VALUES ('user_id', 'bigint'), ('movie_id', 'bigint'), ('rating', 'double'), ('ts', 'bigint'), ('title', 'string'),
           ('genres', 'string'), ('num_ratings_movie', 'bigint'), ('release_year', 'int'), ('rating_date', 'date'),
           ('rating_year', 'int'), ('years_to_rating', 'int')
),
cells AS (
    SELECT *, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM enriched) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT *, data_type IN ('string', 'date') AS is_text, if(is_text, NULL, try_cast(text AS DOUBLE)) AS number
    FROM types LEFT JOIN cells USING (column_name)
)
SELECT column_name, data_type, count(present) AS n_rows, count(present) - count(text) AS n_null,
       count(DISTINCT [text]) FILTER (present) AS n_distinct, min(number) AS min_number, max(number) AS max_number,
       min(text) FILTER (is_text) AS min_text, max(text) FILTER (is_text) AS max_text
FROM typed GROUP BY ALL
