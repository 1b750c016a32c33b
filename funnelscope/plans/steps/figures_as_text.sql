SELECT record_id, if(numerator IS NOT NULL, ratio_text, NULL) AS conversion_rate,
    CAST(numerator AS TEXT) AS numerator, CAST(denominator AS TEXT) AS denominator
FROM figures
