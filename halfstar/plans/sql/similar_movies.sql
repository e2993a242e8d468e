WITH $neighbours
SELECT movie_id, place, neighbour_id, n_common, similarity FROM neighbours
