WITH dwelt AS (
    SELECT *, coalesce(date_diff('day', lag(edit_ts) OVER deal, edit_ts), 0) AS days
    FROM clean_export_records
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY edit_ts, file_name, line_no)
)
SELECT period, old_value, new_value, count(*) AS n_events, CAST(sum(days) AS BIGINT) AS total_days
FROM (SELECT *, unnest([CAST(fiscal_year AS TEXT), fiscal_period]) AS period FROM dwelt)
WHERE fiscal_year BETWEEN 2014 AND 2016
    AND (new_value IN (SELECT stage FROM funnel_stages WHERE status = 'lost')
        OR (old_value = 'Buying Process id.' AND new_value = 'Qualified'))
GROUP BY ALL
