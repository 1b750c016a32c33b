SELECT stage, count(converted_ts) AS numerator,
    count(*) FILTER (converted_ts >= DATE '2016-06-02') AS n_in_grace
FROM rated LEFT JOIN members USING (stage) GROUP BY ALL
