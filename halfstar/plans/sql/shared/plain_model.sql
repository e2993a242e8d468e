-- All splits, scored by the unregularised model of the train rows.
$splits,
model_rows AS (SELECT *, 0 AS variant, split = 'train' AS is_fit, 0 AS lam, 0 AS lam_movie, 0 AS lam_user FROM splits),
$biases
