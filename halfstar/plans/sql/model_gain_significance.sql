WITH $final_model,
steps AS (SELECT unnest([1, 2, 3, 4, 5]) AS step, unnest(['movie', 'user', 'popularity', 'genres', 'age']) AS effect),
drops AS (
    SELECT step, user_id, [mu, b_movie, b_user, b_popularity, b_genres, b_age] AS terms,
           (rating - list_sum(terms[:step])) ** 2 - (rating - list_sum(terms[:step + 1])) ** 2 AS d
    FROM scored, steps WHERE split = 'test'
),
gains AS (SELECT step, effect, count(d) AS n, avg(d) AS gain FROM steps LEFT JOIN drops USING (step) GROUP BY ALL),
clusters AS (SELECT step, user_id, sum(d - gain) AS s FROM drops JOIN gains USING (step) GROUP BY ALL)
SELECT step, effect, n, gain, sqrt(sum(s * s)) / n AS std_error, if(std_error >= 1e-12, gain / std_error, NULL) AS z
FROM gains LEFT JOIN clusters USING (step) GROUP BY step, effect, n, gain
