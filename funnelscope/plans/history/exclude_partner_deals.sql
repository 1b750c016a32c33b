SELECT * EXCLUDE (loaded_ts) FROM field_history ANTI JOIN partner_rows USING (opportunity_id)
