WITH $activity,
samples AS (SELECT entity AS series, n::DOUBLE AS x, 30 AS bins FROM activity),
$histogram
SELECT series AS entity, bin, lo, hi, n, log10_n FROM binned
