SELECT * FROM partner_rows
