SELECT opportunity_id, count(DISTINCT partner) AS n_partners FROM partner_rows GROUP BY ALL
