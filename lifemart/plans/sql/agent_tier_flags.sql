SELECT agent_id,
  CASE WHEN upper(regexp_replace(award, '^\s+|\s+$', '', 'g')) = 'MDRT' THEN 1 ELSE 0 END AS is_mdrt, CASE WHEN upper(regexp_replace(award, '^\s+|\s+$', '', 'g')) = 'COT' THEN 1 ELSE 0 END AS is_cot,
  CASE WHEN upper(regexp_replace(award, '^\s+|\s+$', '', 'g')) = 'TOT' THEN 1 ELSE 0 END AS is_tot, CASE WHEN award IS NOT NULL THEN 1 ELSE 0 END AS any_award,
  CASE WHEN title = 'S' THEN 1 ELSE 0 END AS is_silver, CASE WHEN title = 'G' THEN 1 ELSE 0 END AS is_gold,
  CASE WHEN title = 'P' THEN 1 ELSE 0 END AS is_platinum FROM agents
