SELECT * EXCLUDE (record_id, owner_id, n_versions) FROM current_records WHERE owner_id IS NULL
