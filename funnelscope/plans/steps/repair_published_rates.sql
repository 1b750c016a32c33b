SELECT * REPLACE (
    if(numerator BETWEEN 0 AND denominator,
        numerator * 10000 // greatest(denominator, 1) / 10000, conversion_rate) AS conversion_rate
)
FROM published_rates
