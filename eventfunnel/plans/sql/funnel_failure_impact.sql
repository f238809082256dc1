WITH RECURSIVE {events}, {funnel1},
matches AS (SELECT group_by, ds, depth AS step, min(pos) AS pos FROM fr WHERE depth > 0 GROUP BY ALL),
placed AS (SELECT group_by, ds, event_name, event_time,
                  row_number() OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name NULLS LAST) AS pos,
                  max(exceptionmsg IS NOT NULL) OVER (PARTITION BY group_by, ds, event_time, event_name) AS failed
           FROM e, st WHERE list_contains(st.steps, event_name))
SELECT m.step, CAST(p.failed AS INT) AS failed, count(*) AS member_days,
       count(*) FILTER (fd.depth > m.step) AS continued,
       count(*) FILTER (fd.depth > m.step) / count(*) AS rate
FROM matches m
JOIN placed p ON p.group_by IS NOT DISTINCT FROM m.group_by AND p.ds = m.ds AND p.pos = m.pos
JOIN fd ON fd.group_by IS NOT DISTINCT FROM m.group_by AND fd.ds = m.ds, st
WHERE m.step < len(st.steps)
GROUP BY ALL
