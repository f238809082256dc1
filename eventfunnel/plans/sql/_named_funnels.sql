nf AS (SELECT funnel_id, list_transform(string_split(steps, ','), lambda x: trim(x, ' ')) AS steps FROM funnels),
nt AS (SELECT funnel_id, src, ev, k FROM (
         SELECT funnel_id, CASE WHEN k = 1 THEN NULL ELSE steps[k - 1] END AS src, steps[k] AS ev, k,
                row_number() OVER (PARTITION BY funnel_id, CASE WHEN k = 1 THEN NULL ELSE steps[k - 1] END, steps[k]
                                   ORDER BY k) AS rn
         FROM (SELECT funnel_id, steps, unnest(range(1, len(steps) + 1)) AS k FROM nf)) WHERE rn = 1),
no AS (SELECT nf.funnel_id, group_by, ds, event_name,
              row_number() OVER (PARTITION BY nf.funnel_id, group_by, ds
                                 ORDER BY event_time, event_name NULLS LAST) AS pos
       FROM e JOIN nf ON list_contains(nf.steps, e.event_name)),
nr AS (SELECT DISTINCT funnel_id, group_by, ds, 0::BIGINT AS pos, NULL::VARCHAR AS state,
              NULL::VARCHAR AS src, NULL::BIGINT AS k FROM no
       UNION ALL
       SELECT nr.funnel_id, no.group_by, no.ds, no.pos, CASE WHEN nt.k IS NULL THEN nr.state ELSE nt.ev END,
              nr.state, nt.k
       FROM nr JOIN no ON no.funnel_id = nr.funnel_id AND no.group_by IS NOT DISTINCT FROM nr.group_by
                       AND no.ds = nr.ds AND no.pos = nr.pos + 1
       LEFT JOIN nt ON nt.funnel_id = nr.funnel_id AND nt.src IS NOT DISTINCT FROM nr.state
                    AND nt.ev = no.event_name)
