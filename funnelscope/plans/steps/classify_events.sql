SELECT * FROM field_history JOIN (SELECT DISTINCT event_seq, event FROM cleaned) USING (event_seq)
