WITH RECURSIVE {events},
{funnel1}
SELECT ds, CAST(step AS INTEGER) AS step, CAST(count(DISTINCT group_by) AS DOUBLE) AS members
FROM (SELECT group_by, ds, unnest(range(1, depth + 1)) AS step FROM fd WHERE depth >= 1 AND group_by IS NOT NULL)
GROUP BY ds, step
