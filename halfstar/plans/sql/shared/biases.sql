-- Fits one model per `variant` on the `is_fit` rows of `model_rows` and scores all of them. Unseen keys add 0.
with_mu AS (SELECT *, avg(rating) FILTER (is_fit) OVER (PARTITION BY variant) AS mu FROM model_rows),
with_movie AS (
    SELECT *, sum(rating - mu) FILTER (is_fit) OVER w / (count(*) FILTER (is_fit) OVER w + lam_movie) AS b_movie
    FROM with_mu WINDOW w AS (PARTITION BY variant, movie_id)
),
with_user AS (
    SELECT *, sum(rating - mu - b_movie) FILTER (is_fit) OVER w / (count(*) FILTER (is_fit) OVER w + lam_user) AS b_user
    FROM with_movie WINDOW w AS (PARTITION BY variant, user_id)
),
with_popularity AS (
    SELECT *, sum(rating - mu - b_movie - b_user) FILTER (is_fit) OVER w
                  / (count(*) FILTER (is_fit) OVER w + lam) AS b_popularity
    FROM with_user WINDOW w AS (PARTITION BY variant, num_ratings_movie)
),
with_genres AS (
    SELECT *, sum(rating - mu - b_movie - b_user - b_popularity) FILTER (is_fit) OVER w
                  / (count(*) FILTER (is_fit) OVER w + lam) AS b_genres
    FROM with_popularity WINDOW w AS (PARTITION BY variant, genres)
),
with_age AS (
    SELECT *, sum(rating - mu - b_movie - b_user - b_popularity - b_genres) FILTER (is_fit) OVER w
                  / (count(*) FILTER (is_fit) OVER w + lam) AS b_age
    FROM with_genres WINDOW w AS (PARTITION BY variant, years_to_rating)
),
scored AS (
    SELECT *,
           mu + coalesce(list_sum([b_movie, b_user, b_popularity, b_genres, b_age]), 0) AS pred_raw,
           CASE WHEN pred_raw < 0.5 THEN 0.5 WHEN pred_raw > 5 THEN 5 ELSE pred_raw END AS pred
    FROM with_age
),
listing AS (
    SELECT variant, entry.effect, entry.effect_key, count(*) AS n, any_value(entry.bias) AS bias
    FROM (
        SELECT variant, unnest([
            {'effect': 'mu', 'effect_key': NULL, 'bias': mu},
            {'effect': 'movie', 'effect_key': movie_id::VARCHAR, 'bias': b_movie},
            {'effect': 'user', 'effect_key': user_id::VARCHAR, 'bias': b_user},
            {'effect': 'popularity', 'effect_key': num_ratings_movie::VARCHAR, 'bias': b_popularity},
            {'effect': 'genres', 'effect_key': genres, 'bias': b_genres},
            {'effect': 'age', 'effect_key': years_to_rating::VARCHAR, 'bias': b_age}
        ]) AS entry
        FROM scored WHERE is_fit
    )
    GROUP BY ALL
)
