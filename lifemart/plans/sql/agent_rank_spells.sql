WITH i AS (SELECT DISTINCT entity_id AS agent_id, period, rank_code FROM monthly_images
  WHERE entity_kind = 'agent' AND period <= {as_of} AND rank_code IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY period) - row_number() OVER (PARTITION BY agent_id, rank_code ORDER BY period) AS island FROM i),
s AS (SELECT agent_id, rank_code, min(period) AS since FROM n GROUP BY agent_id, rank_code, island),
t AS (SELECT s.agent_id, since, lead(since) OVER w AS until, rank_code, lag(rank_code) OVER w AS previous_rank FROM s WINDOW w AS (PARTITION BY s.agent_id ORDER BY since))
SELECT t.agent_id, since, until, t.rank_code, previous_rank,
  CAST(greatest(0, floor(date_diff('day', since, coalesce(until, CASE WHEN a.terminated_on <= {as_of} THEN a.terminated_on ELSE {as_of} END)) / 30)) AS INTEGER) AS months_in_rank
FROM t LEFT JOIN agents a ON a.agent_id = t.agent_id
