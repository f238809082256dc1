WITH RECURSIVE {events},
{funnel1},
seg AS (SELECT group_by, ds, arg_min_null(mmappver, (event_time, event_name, mmappver)) AS mmappver
        FROM e, st WHERE list_contains(st.steps, e.event_name) GROUP BY group_by, ds)
SELECT seg.mmappver, count(*) AS member_days, count(*) FILTER (WHERE depth = len(st.steps)) AS completed,
       count(*) FILTER (WHERE depth = len(st.steps)) / count(*) AS rate
FROM fd JOIN seg ON fd.group_by IS NOT DISTINCT FROM seg.group_by AND fd.ds = seg.ds, st
WHERE depth >= 1 GROUP BY seg.mmappver
