SELECT * FROM (
    SELECT event_seq, opportunity_id, edit_ts, unnest([old_value, new_value]) AS stage,
        unnest(['left', 'entered']) AS side
    FROM clean_tracked
    WHERE CAST(edit_ts AS DATE) BETWEEN DATE '2015-09-01' AND DATE '2016-06-01'
) SEMI JOIN rated USING (stage)
