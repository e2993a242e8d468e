-- Pearson's test of `points (x, y)`. The p-value integrates the null density of asin(r) by the midpoint rule.
estimate AS (
    SELECT count(*) AS n, CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM points
),
tail AS (
    SELECT any_value(acos(abs(r))) * avg(sin(acos(abs(r)) * share) ** (n - 3))
               / (pi() / 2 * avg(sin(pi() / 2 * share) ** (n - 3))) AS p_value
    FROM estimate, (SELECT (range + 0.5) / 400000 AS share FROM range(400000))
),
pearson AS (
    SELECT n, r, if(r IS NULL, NULL, n - 2) AS df, r * sqrt(df / nullif(1 - r * r, 0)) AS t, p_value,
           CASE WHEN n > 3 THEN tanh(atanh(r) - 1.959963985 / sqrt(n - 3)) END AS ci_low,
           CASE WHEN n > 3 THEN tanh(atanh(r) + 1.959963985 / sqrt(n - 3)) END AS ci_high
    FROM estimate, tail
)
