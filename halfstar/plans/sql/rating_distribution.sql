SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM ratings) AS share FROM ratings GROUP BY rating
