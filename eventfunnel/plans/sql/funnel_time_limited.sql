WITH RECURSIVE {events},
st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 1),
o AS (SELECT group_by, ds, event_name, event_time,
             row_number() OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name NULLS LAST) AS pos
      FROM e, st WHERE list_contains(st.steps, e.event_name)),
r AS (SELECT o.group_by, o.ds, o.pos, o.event_time, 1 AS k FROM o, st WHERE o.event_name = st.steps[1]
      UNION
      SELECT o.group_by, o.ds, o.pos, o.event_time, r.k + 1
      FROM r JOIN o ON o.group_by IS NOT DISTINCT FROM r.group_by AND o.ds = r.ds AND o.pos > r.pos
                    AND o.event_time <= r.event_time + INTERVAL 30 MINUTE, st
      WHERE r.k < len(st.steps) AND o.event_name = st.steps[r.k + 1])
SELECT group_by, ds, st.steps[1:max(k)] AS states FROM r, st GROUP BY group_by, ds, st.steps
