-- A weighted least-squares quadratic is a weighted mean of the parabolas through every three points.
WITH $age_means,
points AS (SELECT years_to_rating::DOUBLE AS x, mean_rating AS y FROM age_means WHERE mean_rating >= 1.5),
grid AS (
    SELECT range::INTEGER AS point, min(x) + (max(x) - min(x)) * range / 79 AS age
    FROM points, range(80) GROUP BY range
),
reaches AS (
    SELECT point, age, list_sort(list(abs(x - age)))[(3 * count(*)) // 4] AS reach FROM grid, points GROUP BY point, age
),
near AS (
    SELECT point, x - age AS u, y, (1 - (abs(u) / reach) ** 3) ** 3 AS w FROM reaches, points WHERE abs(u) < reach
),
parabolas AS (
    SELECT point, a.w * b.w * c.w * ((a.u - b.u) * (a.u - c.u) * (b.u - c.u)) ** 2 AS weight,
           a.y * b.u * c.u / (a.u - b.u) / (a.u - c.u) + b.y * a.u * c.u / (b.u - a.u) / (b.u - c.u)
               + c.y * a.u * b.u / (c.u - a.u) / (c.u - b.u) AS height
    FROM near a JOIN near b USING (point) JOIN near c USING (point) WHERE a.u < b.u AND b.u < c.u
)
SELECT point, age, sum(weight * height) / sum(weight) AS trend FROM grid LEFT JOIN parabolas USING (point) GROUP BY ALL
