SELECT * FROM tracked
JOIN (SELECT DISTINCT event_seq, fiscal_year, fiscal_quarter, fiscal_period FROM cleaned)
    USING (event_seq)
WHERE edit_ts >= DATE '2013-10-01' AND edit_ts < DATE '2016-10-01'
