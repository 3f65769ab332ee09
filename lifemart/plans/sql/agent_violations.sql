SELECT agent_id, coalesce(len(list_filter(remarks, lambda x: x IS NOT NULL AND (lower(x) LIKE '%verbal%'
  OR lower(x) LIKE '%remind%' OR lower(x) LIKE '%warning%' OR lower(x) LIKE '%temp%'))), 0) AS violations FROM agents
