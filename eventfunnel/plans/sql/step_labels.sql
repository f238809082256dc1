WITH st AS (SELECT list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels WHERE funnel_id = 3)
SELECT recordid, requesturi,
       CASE WHEN list_contains(st.steps, requesturi)
            THEN 'e' || (len(st.steps) - list_position(list_reverse(st.steps), requesturi)) END AS label
FROM request_log, st
