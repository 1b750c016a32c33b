WITH filled AS (
    SELECT stage, opportunity_id,
        bool_or(old_ordinal BETWEEN 1 AND ordinal AND new_ordinal > ordinal) AS converted
    FROM (FROM clean_tracked SEMI JOIN reported_deals USING (opportunity_id))
    JOIN rated ON ordinal IN (old_ordinal, new_ordinal)
        OR (old_ordinal >= 1 AND ordinal BETWEEN old_ordinal AND new_ordinal)
    WHERE edit_ts BETWEEN DATE '2015-09-01' AND DATE '2016-09-01'
    GROUP BY ALL HAVING min(edit_ts) < DATE '2016-06-02'
)
SELECT stage, conversion_rate, numerator, denominator,
    count(*) FILTER (converted) / greatest(count(opportunity_id), 1) AS filled_rate,
    count(*) FILTER (converted) AS filled_numerator, count(opportunity_id) AS filled_denominator
FROM latest_rates LEFT JOIN filled USING (stage)
GROUP BY ALL
