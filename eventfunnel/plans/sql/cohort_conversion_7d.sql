WITH RECURSIVE {events},
{funnel1},
co AS (SELECT group_by, min(ds) AS cohort_ds FROM e WHERE group_by IS NOT NULL GROUP BY group_by),
cv AS (SELECT DISTINCT co.group_by FROM co JOIN fd ON fd.group_by = co.group_by, st
       WHERE fd.depth = len(st.steps)
         AND CAST(fd.ds AS DATE) BETWEEN CAST(co.cohort_ds AS DATE) AND CAST(co.cohort_ds AS DATE) + 6)
SELECT cohort_ds, count(*) AS members, count(cv.group_by) AS converted, count(cv.group_by) / count(*) AS rate
FROM co LEFT JOIN cv USING (group_by) GROUP BY cohort_ds
