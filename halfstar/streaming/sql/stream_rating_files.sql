WITH $checked_lines
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, max(ts) AS last_ts
FROM checked_lines WHERE fault IS NULL GROUP BY ALL
