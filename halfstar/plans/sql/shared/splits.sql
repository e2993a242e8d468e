-- The valid ratings with their `split` under the default seed.
$enriched,
seeded AS (SELECT *, 1 AS seed FROM valid),
$seeded_splits
