SELECT event_seq, opportunity_id, edit_ts, days_in_stage FROM timed
