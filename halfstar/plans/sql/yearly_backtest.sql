WITH $enriched,
years AS (SELECT DISTINCT rating_year AS variant FROM valid WHERE rating_year > (SELECT min(rating_year) FROM valid)),
model_rows AS (
    SELECT *, rating_year < variant AS is_fit, $default_lambdas FROM valid JOIN years ON rating_year <= variant
),
$biases
SELECT variant AS rating_year, count(*) FILTER (is_fit) AS n_fit, count(*) FILTER (NOT is_fit) AS n_scored,
       count(*) - count(b_movie) AS n_new_movie, count(*) - count(b_user) AS n_new_user,
       sqrt(avg((rating - least(greatest(mu + coalesce(b_movie, 0) + coalesce(b_user, 0), 0.5), 5)) ** 2)
            FILTER (NOT is_fit)) AS rmse,
       sqrt(avg((rating - mu) ** 2) FILTER (NOT is_fit)) AS rmse_mean
FROM with_user GROUP BY variant
