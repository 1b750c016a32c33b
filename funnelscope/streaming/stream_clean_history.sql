SELECT DISTINCT event_seq, opportunity_id, edit_ts, event, old_value, new_value, deal_type, owner_id
FROM clean_tracked LEFT JOIN opportunities USING (opportunity_id)
