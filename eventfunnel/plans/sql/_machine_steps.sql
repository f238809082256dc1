t AS (SELECT machine_id, source, event_name, target, ord FROM (
        SELECT tr.*, row_number() OVER (PARTITION BY tr.machine_id, tr.source, tr.event_name ORDER BY tr.ord) AS rn
        FROM (SELECT DISTINCT * FROM machine_transitions) tr JOIN state_machines m USING (machine_id)
        WHERE list_contains(m.states, tr.source) AND list_contains(m.states, tr.target)) WHERE rn = 1),
o AS (SELECT group_by, ds, event_name, event_time,
             row_number() OVER (PARTITION BY group_by, ds ORDER BY event_time, event_name NULLS LAST) AS pos FROM e),
r AS (SELECT m.machine_id, d.group_by, d.ds, 0::BIGINT AS pos, m.start_state AS state,
             NULL::VARCHAR AS event_name, NULL::TIMESTAMP AS event_time, NULL::VARCHAR AS src, NULL::VARCHAR AS fired
      FROM (SELECT DISTINCT group_by, ds FROM o) d, state_machines m
      UNION ALL
      SELECT r.machine_id, o.group_by, o.ds, o.pos, coalesce(t.target, r.state), o.event_name, o.event_time,
             r.state, t.target
      FROM r JOIN o ON o.group_by IS NOT DISTINCT FROM r.group_by AND o.ds = r.ds AND o.pos = r.pos + 1
      LEFT JOIN t ON t.machine_id = r.machine_id AND t.source = r.state AND t.event_name = o.event_name)
