SELECT opportunity_id, event, field_event, old_value, new_value, current_stage,
    CAST(created_ts AS DATE) AS created_date, CAST(edit_ts AS DATE) AS modified_date,
    CAST(year(edit_ts) AS INT) AS edit_year, CAST(month(edit_ts) AS INT) AS edit_month,
    owner_name, DATE '2015-09-01' AS start_date, DATE '2016-09-01' AS end_date
FROM clean_tracked JOIN reported_deals USING (opportunity_id)
WHERE edit_ts BETWEEN DATE '2015-09-01' AND DATE '2016-09-01'
