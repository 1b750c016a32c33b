SELECT tracked.*, probability
FROM tracked LEFT JOIN funnel_stages ON new_value IN (stage, former_name)
