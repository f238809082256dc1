WITH {events},
st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 1),
k AS (SELECT e.* FROM e, st WHERE list_contains(st.steps, e.event_name)),
r AS (SELECT group_by, ds, event_name, event_time,
             CAST(rank() OVER (PARTITION BY group_by ORDER BY event_time) AS INTEGER) AS rank FROM k)
SELECT group_by, ds, list({'event_name': event_name, 'event_time': event_time, 'rank': rank}
                          ORDER BY rank, event_name) AS info
FROM r GROUP BY group_by, ds
