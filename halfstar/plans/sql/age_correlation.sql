WITH $age_means,
points AS (SELECT years_to_rating AS x, mean_rating AS y FROM age_means),
$pearson
SELECT * FROM pearson
