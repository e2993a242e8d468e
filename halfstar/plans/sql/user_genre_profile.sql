WITH $enriched,
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_user FROM valid),
tastes AS (
    SELECT user_id, genre, count(*) AS n, avg(rating) AS mean_rating, count(*) / any_value(n_user) AS share
    FROM counted JOIN movie_genres USING (movie_id) GROUP BY ALL
)
SELECT *, share / (sum(n) OVER (PARTITION BY genre) / (SELECT count(*) FROM valid)) AS lift FROM tastes
