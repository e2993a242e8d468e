WITH $splits,
marked AS (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY user_id, movie_id) AS pair_in_train,
           bool_or(split = 'train') OVER (PARTITION BY user_id, movie_id, rating, ts) AS copy_in_train
    FROM splits
),
shares AS (
    SELECT split, rating, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share FROM splits GROUP BY split, rating
),
in_common AS (
    SELECT own.split, sum(least(own.share, train.share)) AS mass
    FROM shares own JOIN shares train ON own.rating = train.rating AND train.split = 'train' GROUP BY ALL
)
SELECT split, count(*) AS n_rows, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
       1 - coalesce(any_value(mass), 0) AS distance,
       count(*) FILTER (pair_in_train) AS n_pair_in_train, count(*) FILTER (copy_in_train) AS n_copy_in_train
FROM marked LEFT JOIN in_common USING (split) GROUP BY split
