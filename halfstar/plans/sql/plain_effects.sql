WITH $plain_model
SELECT effect, effect_key, n, bias FROM listing WHERE effect <> 'mu'
