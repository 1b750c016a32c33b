SELECT stage, opportunity_id, converted_ts IS NOT NULL AS converted,
    conversion_rate, numerator, denominator
FROM members JOIN latest_rates USING (stage)
