WITH RECURSIVE {events},
st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 1),
o AS (SELECT group_by, event_time, event_name,
             lag(event_time) OVER (PARTITION BY group_by ORDER BY event_time, event_name NULLS LAST) AS prev
      FROM e WHERE group_by IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY group_by ORDER BY event_time, event_name NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
ss AS (SELECT group_by, sid, min(event_time) AS session_start FROM s GROUP BY group_by, sid),
so AS (SELECT s.group_by, s.sid, s.event_name,
              row_number() OVER (PARTITION BY s.group_by, s.sid ORDER BY event_time, event_name NULLS LAST) AS pos
       FROM s, st WHERE list_contains(st.steps, s.event_name)),
r AS (SELECT DISTINCT group_by, sid, 0::BIGINT AS pos, 0 AS depth FROM so
      UNION ALL
      SELECT so.group_by, so.sid, so.pos,
             CASE WHEN so.event_name = st.steps[r.depth + 1] THEN r.depth + 1 ELSE r.depth END
      FROM r JOIN so ON so.group_by = r.group_by AND so.sid = r.sid AND so.pos = r.pos + 1, st)
SELECT r.group_by, ss.session_start, st.steps[1:max(r.depth)] AS states
FROM r JOIN ss USING (group_by, sid), st
GROUP BY r.group_by, r.sid, ss.session_start, st.steps HAVING max(r.depth) >= 1
