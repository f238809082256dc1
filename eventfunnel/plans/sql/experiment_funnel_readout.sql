WITH RECURSIVE {events},
m AS (SELECT group_by, min(v) AS v, min(event_time) AS since
      FROM (SELECT group_by, event_time, json_extract_string(requestattribute, '$.abGroup') AS v FROM e)
      WHERE group_by IS NOT NULL AND v IN ('A', 'B') GROUP BY group_by HAVING min(v) = max(v)),
st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 1),
fo AS (SELECT group_by, ds, event_name, row_number() OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name) AS pos
       FROM e JOIN m USING (group_by), st WHERE event_time >= since AND list_contains(st.steps, event_name)),
fr AS (SELECT DISTINCT group_by, ds, 0::BIGINT AS pos, 0 AS depth FROM fo
       UNION ALL
       SELECT fo.group_by, fo.ds, fo.pos,
              CASE WHEN fo.event_name = st.steps[fr.depth + 1] THEN fr.depth + 1 ELSE fr.depth END
       FROM fr JOIN fo ON fo.group_by = fr.group_by AND fo.ds = fr.ds AND fo.pos = fr.pos + 1, st),
b AS (SELECT m.group_by, v, coalesce(max(depth), 0) AS depth FROM m LEFT JOIN fr USING (group_by) GROUP BY ALL),
k AS (SELECT unnest(range(1, len(steps) + 1))::INTEGER AS step FROM st),
c AS (SELECT step, count(*) FILTER (v = 'A') AS members_a, count(*) FILTER (v = 'A' AND depth >= step) AS reached_a,
             count(*) FILTER (v = 'B') AS members_b, count(*) FILTER (v = 'B' AND depth >= step) AS reached_b
      FROM k, b GROUP BY step),
p AS (SELECT *, (reached_a + reached_b) / (members_a + members_b) AS p FROM c)
SELECT step, members_a, reached_a, members_b, reached_b,
       CASE WHEN p > 0 AND p < 1 AND members_a > 0 AND members_b > 0
            THEN (reached_b / members_b - reached_a / members_a) / sqrt(p * (1 - p) * (1 / members_a + 1 / members_b)) END AS z
FROM p
