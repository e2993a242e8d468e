WITH $final_model
SELECT effect, effect_key, n, bias FROM listing WHERE effect <> 'mu'
UNION ALL SELECT 'mu', NULL, count(*), avg(rating) FROM splits WHERE split = 'train'
