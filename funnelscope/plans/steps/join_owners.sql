SELECT owner_id, * EXCLUDE (owner_id) FROM opportunities JOIN owners USING (owner_id)
