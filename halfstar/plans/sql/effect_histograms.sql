WITH $plain_model,
samples AS (SELECT effect AS series, bias AS x, 10 AS bins FROM listing WHERE effect <> 'mu'),
$histogram
SELECT series AS effect, bin, lo, hi, n FROM binned
