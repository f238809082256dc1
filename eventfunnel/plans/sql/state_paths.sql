WITH RECURSIVE {events},
{machine_steps}
SELECT machine_id, group_by, ds, list(fired ORDER BY pos) AS states
FROM r WHERE pos > 0 AND fired IS NOT NULL AND fired <> src
GROUP BY machine_id, group_by, ds
