WITH $feed, $catalog
SELECT event_id, user_id, movie_id, rating, ts, genres, rating_date,
       year(rating_date)::INTEGER - release_year AS years_to_rating, is_late
FROM rates LEFT JOIN catalog USING (movie_id)
