WITH e AS (SELECT DISTINCT ON (entry_id) * FROM commission_entries),
f AS (SELECT e.* FROM e WHERE entry_code = 'commission' AND extract_type IN ('N', 'X') AND agent_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM plans p WHERE p.plan_id = e.plan_id AND p.version = e.version))
SELECT policy_id, agent_id,
  CAST(sum(CASE WHEN side = 'D' THEN amount WHEN side = 'C' THEN -amount END) FILTER (WHERE account = 'first_year') AS DECIMAL(28,2)) AS fyc,
  CAST(sum(CASE WHEN side = 'D' THEN amount WHEN side = 'C' THEN -amount END) FILTER (WHERE account IN ('year2', 'later')) AS DECIMAL(28,2)) AS ryc
FROM f GROUP BY ALL
