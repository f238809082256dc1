WITH RECURSIVE {events},
{funnel1},
b AS (SELECT group_by, max(depth) AS best FROM fd WHERE group_by IS NOT NULL GROUP BY group_by HAVING max(depth) >= 1)
SELECT b.group_by, CAST(b.best AS INTEGER) AS best_step,
       (SELECT min(ds) FROM fd WHERE fd.group_by = b.group_by AND fd.depth = b.best) AS first_ds,
       (SELECT count(DISTINCT ds) FROM e WHERE e.group_by = b.group_by) AS days_active
FROM b
