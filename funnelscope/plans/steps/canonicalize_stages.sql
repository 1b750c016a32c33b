SELECT h.* REPLACE (
    coalesce(was.stage, old_value) AS old_value, coalesce(now.stage, new_value) AS new_value
)
FROM field_history AS h
LEFT JOIN funnel_stages AS was ON was.former_name = h.old_value
LEFT JOIN funnel_stages AS now ON now.former_name = h.new_value
