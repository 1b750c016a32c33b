SELECT * FROM field_history WHERE field_event IS DISTINCT FROM 'SDR Created By'
