-- The mean rating of much-rated movies by age.
$enriched,
age_means AS (
    SELECT years_to_rating, count(*) AS n, avg(rating) AS mean_rating
    FROM valid WHERE num_ratings_movie > 4000 AND years_to_rating >= 0 GROUP BY ALL
)
