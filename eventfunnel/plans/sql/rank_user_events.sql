WITH {events},
st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 1),
k AS (SELECT e.* FROM e, st WHERE list_contains(st.steps, e.event_name))
SELECT group_by, event_name, event_time, ds,
       CAST(rank() OVER (PARTITION BY group_by ORDER BY event_time) AS INTEGER) AS rank
FROM k
