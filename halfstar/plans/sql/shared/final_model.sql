-- All splits, scored by the model of the train rows.
$splits,
model_rows AS (SELECT *, 0 AS variant, split = 'train' AS is_fit, $default_lambdas FROM splits),
$biases
