SELECT policy_id, count(*) AS rows, count(DISTINCT loaded_at) AS versions, list_sort(list_distinct(list(status))) AS statuses
FROM policies GROUP BY policy_id HAVING count(*) > 1
