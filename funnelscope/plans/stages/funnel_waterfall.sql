WITH cells AS (
    SELECT *, opens + INTERVAL 3 MONTH AS closes,
        year(closes) || 'Q' || quarter(closes) AS fiscal_period
    FROM range(DATE '2013-10-01', DATE '2016-10-01', INTERVAL 3 MONTH) AS quarters(opens),
        open_stages
),
placed AS (
    SELECT *, valid_to >= opens AND valid_to < closes AS ends,
        (SELECT ordinal FROM funnel_stages WHERE stage = next_stage) AS next_ordinal
    FROM cells LEFT JOIN stays USING (stage)
)
SELECT fiscal_period, stage,
    count(*) FILTER (valid_from < opens AND (valid_to IS NULL OR valid_to >= opens)) AS n_opening,
    count(*) FILTER (valid_from >= opens AND valid_from < closes) AS n_entered,
    count(*) FILTER (ends AND next_ordinal > ordinal) AS n_advanced,
    count(*) FILTER (ends AND next_ordinal < 0) AS n_lost,
    count(*) FILTER (ends) - n_advanced - n_lost AS n_other,
    n_opening + n_entered - n_advanced - n_lost - n_other AS n_closing
FROM placed GROUP BY fiscal_period, stage
