WITH $age_means
SELECT * FROM age_means
