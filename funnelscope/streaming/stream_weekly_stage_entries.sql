SELECT CAST(date_trunc('week', edit_ts) AS DATE) AS week_start, stage,
    count(*) FILTER (NOT late) AS n_entries,
    count(DISTINCT opportunity_id) FILTER (NOT late) AS n_deals,
    count(*) FILTER (late) AS n_late
FROM (SELECT *, loaded_ts > edit_ts + INTERVAL 168 HOUR AS late FROM arrivals)
GROUP BY ALL
