SELECT * REPLACE (
    coalesce(old_value, 'Created') AS old_value, coalesce(new_value, 'Created') AS new_value
)
FROM field_history
