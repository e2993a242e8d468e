WITH $parsed_movies
SELECT movie_id, title, genres FROM parsed_movies
