-- Movies with their release year, and one row per movie and single genre.
catalog AS (
    SELECT movie_id, title, genres,
           CASE WHEN regexp_full_match(digits, ' *[0-9]+ *') THEN trim(digits)::INTEGER END AS release_year
    FROM (SELECT *, regexp_extract(title, '(?s)(.{0,4}).\z', 1) AS digits FROM movies)
),
movie_genres AS (
    SELECT DISTINCT movie_id, lower(trim(piece, ' ')) AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''
)
