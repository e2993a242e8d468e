WITH $enriched,
dated AS (SELECT *, count(*) OVER (PARTITION BY rating_year) AS n_year FROM valid WHERE ts IS NOT NULL)
SELECT genre, rating_year, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       count(*) / any_value(n_year) AS share
FROM dated JOIN movie_genres USING (movie_id) GROUP BY ALL
