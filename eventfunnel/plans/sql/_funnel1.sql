st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 1),
fo AS (SELECT group_by, ds, event_name,
              row_number() OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name NULLS LAST) AS pos
       FROM e, st WHERE list_contains(st.steps, e.event_name)),
fr AS (SELECT DISTINCT group_by, ds, 0::BIGINT AS pos, 0 AS depth FROM fo
       UNION ALL
       SELECT fo.group_by, fo.ds, fo.pos,
              CASE WHEN fo.event_name = st.steps[fr.depth + 1] THEN fr.depth + 1 ELSE fr.depth END
       FROM fr JOIN fo ON fo.group_by IS NOT DISTINCT FROM fr.group_by AND fo.ds = fr.ds AND fo.pos = fr.pos + 1, st),
fd AS (SELECT group_by, ds, max(depth) AS depth FROM fr GROUP BY group_by, ds)
