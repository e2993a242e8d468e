WITH $enriched,
points AS (SELECT num_ratings_movie AS x, avg(rating) AS y FROM valid GROUP BY ALL),
$pearson
SELECT * FROM pearson
