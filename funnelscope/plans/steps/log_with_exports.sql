SELECT * FROM field_history
UNION ALL BY NAME
SELECT opportunity_id, edit_ts, field_event, old_value, new_value, file_name, line_no
FROM export_records
