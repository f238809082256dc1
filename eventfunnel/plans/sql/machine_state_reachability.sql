WITH RECURSIVE
t AS (SELECT machine_id, source, target FROM (
        SELECT tr.*, row_number() OVER (PARTITION BY tr.machine_id, tr.source, tr.event_name ORDER BY tr.ord) AS rn
        FROM (SELECT DISTINCT * FROM machine_transitions) tr) x JOIN state_machines m USING (machine_id)
      WHERE rn = 1 AND list_contains(m.states, x.source) AND list_contains(m.states, x.target)),
r AS (SELECT machine_id, start_state AS state, 0 AS hops FROM state_machines
      UNION
      SELECT r.machine_id, t.target, r.hops + 1 FROM r JOIN t ON t.machine_id = r.machine_id AND t.source = r.state
      WHERE r.hops < 64)
SELECT machine_id, state, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY machine_id, state
