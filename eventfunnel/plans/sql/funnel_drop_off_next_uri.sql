WITH RECURSIVE {events},
st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 1),
o AS (SELECT group_by, ds, event_name,
             row_number() OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name NULLS LAST) AS pos FROM e),
r AS (SELECT DISTINCT group_by, ds, 0::BIGINT AS pos, 0 AS depth, 0::BIGINT AS mpos FROM o
      UNION ALL
      SELECT o.group_by, o.ds, o.pos,
             CASE WHEN o.event_name = st.steps[r.depth + 1] THEN r.depth + 1 ELSE r.depth END,
             CASE WHEN o.event_name = st.steps[r.depth + 1] THEN o.pos ELSE r.mpos END
      FROM r JOIN o ON o.group_by IS NOT DISTINCT FROM r.group_by AND o.ds = r.ds AND o.pos = r.pos + 1, st),
f AS (SELECT group_by, ds, arg_max(depth, pos) AS depth, arg_max(mpos, pos) AS mpos FROM r GROUP BY group_by, ds)
SELECT CAST(f.depth AS INTEGER) AS stopped_step, o.event_name AS next_uri, count(*) AS member_days
FROM f LEFT JOIN o ON o.group_by IS NOT DISTINCT FROM f.group_by AND o.ds = f.ds AND o.pos = f.mpos + 1, st
WHERE f.depth >= 1 AND f.depth < len(st.steps)
GROUP BY 1, 2
