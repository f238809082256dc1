WITH {events},
o AS (SELECT group_by, event_time, event_name,
             lag(event_time) OVER (PARTITION BY group_by ORDER BY event_time, event_name NULLS LAST) AS prev
      FROM e WHERE group_by IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY group_by ORDER BY event_time, event_name NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT group_by, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       arg_min_null(event_name, (event_time, event_name IS NULL, event_name)) AS first_uri,
       arg_max_null(event_name, (event_time, event_name IS NULL, event_name)) AS last_uri
FROM s GROUP BY group_by, sid
