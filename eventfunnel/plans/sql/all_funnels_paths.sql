WITH RECURSIVE {events},
{named_funnels}
SELECT funnel_id, group_by, ds, list(state ORDER BY pos) AS states
FROM nr WHERE k IS NOT NULL AND state IS DISTINCT FROM src
GROUP BY funnel_id, group_by, ds
