SELECT * FROM field_history WHERE edit_ts BETWEEN DATE '2015-09-01' AND DATE '2016-09-01'
