WITH {events},
o AS (SELECT event_name AS a,
             lead(event_name) OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name) AS b
      FROM e WHERE event_name IS NOT NULL),
c AS (SELECT a, b, count(*) AS n FROM o WHERE b IS NOT NULL GROUP BY a, b),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY n DESC, b COLLATE "C") AS rn,
             sum(n) OVER (PARTITION BY a) AS total FROM c)
SELECT a AS requesturi, b AS next_uri, n / total AS probability, total::BIGINT AS pairs FROM r WHERE rn = 1
