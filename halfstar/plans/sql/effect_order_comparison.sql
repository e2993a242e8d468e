-- Each order's keys are moved into the columns that are fitted first, second and so on.
WITH $splits,
others AS (SELECT unnest(['popularity', 'genres', 'age']) AS name),
orders AS (
    SELECT head || [a.name, b.name, c.name] AS names, array_to_string(names, ',') AS variant
    FROM (SELECT unnest([['movie', 'user'], ['user', 'movie']]) AS head), others a, others b, others c
    WHERE len(list_distinct([a.name, b.name, c.name])) = 3
),
keyed AS (
    SELECT rating, split, MAP {
        'movie': movie_id::VARCHAR, 'user': user_id::VARCHAR, 'popularity': num_ratings_movie::VARCHAR,
        'genres': genres, 'age': years_to_rating::VARCHAR
    } AS key_of
    FROM splits WHERE split <> 'validation'
),
model_rows AS (
    SELECT rating, variant, split = 'train' AS is_fit, $default_lambdas,
           key_of[names[1]] AS movie_id, key_of[names[2]] AS user_id, key_of[names[3]] AS num_ratings_movie,
           key_of[names[4]] AS genres, key_of[names[5]] AS years_to_rating
    FROM keyed, orders
),
$biases
SELECT variant AS effect_order, sqrt(avg((rating - pred_raw) ** 2) FILTER (NOT is_fit)) AS rmse
FROM orders LEFT JOIN scored USING (variant) GROUP BY ALL
