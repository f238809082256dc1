WITH {events},
o AS (SELECT event_name AS from_uri,
             lead(event_name) OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name NULLS LAST) AS to_uri,
             lead(event_time) OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name NULLS LAST) AS nt
      FROM e)
SELECT from_uri, to_uri, count(*) AS pairs FROM o WHERE nt IS NOT NULL GROUP BY 1, 2
