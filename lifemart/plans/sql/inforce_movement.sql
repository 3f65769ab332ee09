WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY loaded_at DESC) AS rn FROM policies WHERE loaded_at < {as_of} + 1) WHERE rn = 1),
p AS (SELECT *, status IN ('1','2','3','5','7') OR ended_on > {as_of} AS live FROM cur WHERE effective_on <= {as_of} AND
  (status IN ('1','2','3','5','7') OR (status IN ('B','D','E','F','H','M','T','X') AND (ended_on > {as_of} OR ended_on > effective_on)))),
m AS (SELECT last_day(effective_on) AS month_end, channel_code, 'J' AS what FROM p
      UNION ALL SELECT last_day(ended_on), channel_code, status FROM p WHERE NOT live),
g AS (SELECT month_end, channel_code, count(*) FILTER (WHERE what = 'J') AS joined, count(*) FILTER (WHERE what IN ('B','E')) AS lapsed,
        count(*) FILTER (WHERE what IN ('F','H')) AS matured, count(*) FILTER (WHERE what IN ('D','M','T')) AS claimed,
        count(*) FILTER (WHERE what = 'X') AS rejected FROM m GROUP BY ALL),
c AS (SELECT *, sum(joined - lapsed - matured - claimed - rejected) OVER (PARTITION BY channel_code ORDER BY month_end) AS closing FROM g)
SELECT month_end, channel_code, CAST(closing - joined + lapsed + matured + claimed + rejected AS BIGINT) AS opening,
  joined, lapsed, matured, claimed, rejected, CAST(closing AS BIGINT) AS closing FROM c
