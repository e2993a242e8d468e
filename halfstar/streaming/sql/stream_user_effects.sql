WITH $feed, $history_biases
SELECT user_id, count(*) - count(event_id) AS n_history, count(event_id) AS n_feed,
       sum(rating - mu - coalesce(b_movie, 0)) / (count(*) + 4.25) AS bias
FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM rates) LEFT JOIN movie_biases USING (movie_id), overall
GROUP BY user_id HAVING n_feed > 0
