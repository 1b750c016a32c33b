WITH former AS (SELECT former_name FROM funnel_stages WHERE former_name <> stage),
scrubbed AS (
    SELECT old_value, new_value,
        if(old_value IN (FROM noise_values) OR new_value IN (FROM noise_values), NULL, old_value)
            AS kept
    FROM field_history
)
SELECT count(*) AS n_edits,
    count(old_value) - count(kept) AS n_scrubbed,
    2 * count(*) - count(kept) - count(new_value) AS n_filled,
    count(*) FILTER (kept IN (FROM former)) + count(*) FILTER (new_value IN (FROM former))
        AS n_renamed
FROM scrubbed
