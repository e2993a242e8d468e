-- Bins `samples (series, x, bins)`.
layout AS (
    SELECT series, max(x) - min(x) < 1e-9 AS is_flat,
           (max(x) - min(x)) / if(is_flat, 1, any_value(bins) - 1) AS width,
           if(is_flat, min(x), (floor(min(x) / width - 0.5) + 0.5) * width) AS origin
    FROM samples GROUP BY series
),
occupied AS (
    SELECT series, if(is_flat, 0, greatest(0, ceil((x - origin) / width - 1e-8) - 1))::INTEGER AS bin, count(*) AS n
    FROM samples JOIN layout USING (series) GROUP BY ALL
),
binned AS (
    SELECT series, bin, origin + bin * width AS lo, lo + width AS hi, coalesce(occupied.n, 0) AS n,
           log10(occupied.n) AS log10_n
    FROM (SELECT series, unnest(range(max(bin) + 1))::INTEGER AS bin FROM occupied GROUP BY series)
    JOIN layout USING (series) LEFT JOIN occupied USING (series, bin)
)
