SELECT record_id, conversion_rate, numerator, denominator,
    if(denominator = 0, 0, numerator / denominator) AS implied
FROM published_rates WHERE numerator IS NOT NULL AND denominator IS NOT NULL
