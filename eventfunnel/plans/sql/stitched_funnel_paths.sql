WITH RECURSIVE {events},
st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 1),
d AS (SELECT nullif(group_by, '') AS member, nullif(mmdeviceid, '') AS device, event_name, event_time, ds FROM e),
k AS (SELECT device, event_time, min(member) AS member FROM d WHERE member IS NOT NULL AND device IS NOT NULL GROUP BY ALL),
a AS (SELECT DISTINCT device, event_time FROM d WHERE member IS NULL AND device IS NOT NULL),
own AS (SELECT a.device, a.event_time, coalesce(n.member, p.member) AS owner
        FROM a ASOF LEFT JOIN k n ON a.device = n.device AND a.event_time <= n.event_time
               ASOF LEFT JOIN k p ON a.device = p.device AND a.event_time > p.event_time),
s AS (SELECT coalesce(d.member, own.owner) AS group_by, d.ds, d.event_time, d.event_name
      FROM d LEFT JOIN own ON d.member IS NULL AND own.device = d.device AND own.event_time = d.event_time),
o AS (SELECT group_by, ds, event_name, row_number() OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name) AS pos
      FROM s, st WHERE group_by IS NOT NULL AND list_contains(st.steps, event_name)),
r AS (SELECT DISTINCT group_by, ds, 0::BIGINT AS pos, 0 AS depth FROM o
      UNION ALL
      SELECT o.group_by, o.ds, o.pos, CASE WHEN o.event_name = st.steps[r.depth + 1] THEN r.depth + 1 ELSE r.depth END
      FROM r JOIN o ON o.group_by = r.group_by AND o.ds = r.ds AND o.pos = r.pos + 1, st)
SELECT group_by, ds, st.steps[1:max(depth)] AS states
FROM r, st GROUP BY group_by, ds, st.steps HAVING max(depth) >= 1
