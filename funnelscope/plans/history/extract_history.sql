SELECT opportunity_id, DATE '2015-09-01' AS start_date, DATE '2016-09-01' AS end_date, edit_ts,
    created_ts, last_modified_ts, field_event, old_value, new_value, opp_name, current_stage,
    owner_name
FROM tracked JOIN reported_deals USING (opportunity_id)
WHERE edit_ts BETWEEN start_date AND end_date
