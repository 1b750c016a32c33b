WITH limits AS (
    SELECT stage,
        CAST(floor(avg(days)) + 2 * floor(round(stddev_samp(days), 9)) AS INT) AS limit_days
    FROM stays SEMI JOIN open_stages USING (stage) GROUP BY ALL
)
SELECT opportunity_id, owner_id, stage,
    CAST(date_diff('day', valid_from, DATE '2016-10-01') AS INT) AS days_waiting, limit_days
FROM stays JOIN limits USING (stage) JOIN opportunities USING (opportunity_id)
WHERE valid_to IS NULL AND days_waiting > limit_days
