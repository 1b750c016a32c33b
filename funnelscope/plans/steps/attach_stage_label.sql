SELECT record_id, from_stage, p.to_stage, funnel_stages.to_stage AS label
FROM published_rates AS p LEFT JOIN funnel_stages ON from_stage IN (stage, former_name)
