WITH RECURSIVE {events},
st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 7),
o AS (SELECT group_by, ds, event_name,
             row_number() OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name NULLS LAST) AS pos
      FROM e, st WHERE list_contains(st.steps, e.event_name)),
r AS (SELECT DISTINCT group_by, ds, 0::BIGINT AS pos, 0 AS depth FROM o
      UNION ALL
      SELECT o.group_by, o.ds, o.pos,
             CASE WHEN o.event_name = st.steps[r.depth + 1] THEN r.depth + 1 ELSE r.depth END
      FROM r JOIN o ON o.group_by IS NOT DISTINCT FROM r.group_by AND o.ds = r.ds AND o.pos = r.pos + 1, st)
SELECT group_by, ds, st.steps[1:max(depth)] AS states
FROM r, st GROUP BY group_by, ds, st.steps HAVING max(depth) >= 1
