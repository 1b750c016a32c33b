SELECT CAST(NULL AS TEXT) AS file_name, CAST(NULL AS BIGINT) AS row_no,
    opportunity_id, event, field_event, old_value, new_value, current_stage,
    CAST(created_ts AS DATE) AS created_date, CAST(edit_ts AS DATE) AS modified_date,
    CAST(year(edit_ts) AS INT) AS edit_year, CAST(month(edit_ts) AS INT) AS edit_month, owner_name
FROM clean_tracked LEFT JOIN opportunities USING (opportunity_id) LEFT JOIN owners USING (owner_id)
