-- Person keys: smallest visitor key of each connected part of the graph
-- linking visitor keys to member ids seen on the same rows (DuckDB dialect).
WITH RECURSIVE links AS (
  SELECT DISTINCT user_pseudo_id AS v, user_id AS m FROM web_events
  WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL
),
vv AS (SELECT DISTINCT a.v AS x, b.v AS y FROM links a JOIN links b ON a.m = b.m),
reach(x, y) AS (
  SELECT x, y FROM vv
  UNION
  SELECT r.x, e.y FROM reach r JOIN vv e ON r.y = e.x
),
pk AS (SELECT x AS v, min(y) AS person_key FROM reach GROUP BY 1),
parts AS (
  SELECT pk.person_key, count(DISTINCT l.v) AS visitors, count(DISTINCT l.m) AS members
  FROM links l JOIN pk ON pk.v = l.v GROUP BY 1
),
visitors AS (SELECT DISTINCT user_pseudo_id AS v FROM web_events WHERE user_pseudo_id IS NOT NULL)
SELECT visitors.v AS user_pseudo_id, coalesce(pk.person_key, visitors.v) AS person_key,
  CAST(coalesce(parts.visitors, 1) AS BIGINT) AS visitors, CAST(coalesce(parts.members, 0) AS BIGINT) AS members
FROM visitors LEFT JOIN pk ON pk.v = visitors.v LEFT JOIN parts ON parts.person_key = pk.person_key
