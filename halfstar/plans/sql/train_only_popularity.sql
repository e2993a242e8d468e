WITH $splits,
countings AS (SELECT unnest(['all', 'train']) AS variant),
model_rows AS (
    SELECT * REPLACE (
               if(variant = 'all', num_ratings_movie,
                  count(*) FILTER (split = 'train') OVER (PARTITION BY variant, movie_id)) AS num_ratings_movie
           ),
           split = 'train' AS is_fit, $default_lambdas
    FROM splits, countings
),
$biases
SELECT variant AS counted_on, count(DISTINCT num_ratings_movie) FILTER (is_fit) AS n_popularity_keys,
       sqrt(avg((rating - pred) ** 2) FILTER (split = 'test')) AS test_rmse,
       sqrt(avg((rating - pred) ** 2) FILTER (split = 'validation')) AS validation_rmse
FROM countings LEFT JOIN scored USING (variant) GROUP BY ALL
