WITH RECURSIVE {events},
{named_funnels}
SELECT nr.funnel_id, CAST(nr.k AS INTEGER) AS step, nf.steps[nr.k] AS step_name, count(DISTINCT (nr.group_by, nr.ds)) AS member_days
FROM nr JOIN nf USING (funnel_id) WHERE nr.k IS NOT NULL
GROUP BY nr.funnel_id, nr.k, nf.steps[nr.k]
