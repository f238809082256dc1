WITH RECURSIVE {events},
{machine_steps},
p AS (SELECT machine_id, group_by, ds, string_agg(fired, ',' ORDER BY pos) AS path
      FROM r WHERE pos > 0 AND fired IS NOT NULL AND fired <> src GROUP BY machine_id, group_by, ds)
SELECT machine_id, path, count(*) AS member_days FROM p GROUP BY machine_id, path
