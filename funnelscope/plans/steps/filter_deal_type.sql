SELECT * FROM opportunities WHERE deal_type = 'New Business'
