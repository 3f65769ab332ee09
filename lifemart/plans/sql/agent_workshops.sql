SELECT agent_id, coalesce(len(list_filter(workshop_dates, lambda d: d IS NOT NULL)), 0) AS workshops
FROM agents WHERE class_code IN ('01', '98') AND terminated_on IS NULL
