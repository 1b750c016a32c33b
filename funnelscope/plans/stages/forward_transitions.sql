SELECT was.stage AS old_stage, now.stage AS new_stage,
    now.ordinal - was.ordinal - 1 AS stages_skipped,
    count(DISTINCT event_seq) AS n_events, count(DISTINCT opportunity_id) AS n_deals
FROM open_stages AS was
JOIN funnel_stages AS now ON now.ordinal > was.ordinal AND (was.ordinal >= 1 OR now.ordinal = 1)
LEFT JOIN clean_tracked ON old_value = was.stage AND new_value = now.stage
GROUP BY ALL
