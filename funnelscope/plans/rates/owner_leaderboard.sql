SELECT stage, CAST(row_number() OVER best_first AS INT) AS position, owner_id, owner_name,
    conversion_rate, numerator, denominator
FROM owner_rates
WHERE denominator >= 5
WINDOW best_first AS (PARTITION BY stage ORDER BY conversion_rate DESC, denominator DESC, owner_id)
QUALIFY position <= 10
