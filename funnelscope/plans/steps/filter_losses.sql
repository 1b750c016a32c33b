SELECT opportunity_id, edit_ts, event_seq, old_value, new_value, days_in_stage FROM losses
