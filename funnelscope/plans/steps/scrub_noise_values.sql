SELECT * REPLACE (
    if(old_value IN (FROM noise_values) OR new_value IN (FROM noise_values), NULL, old_value)
        AS old_value
)
FROM field_history
