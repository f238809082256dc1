WITH RECURSIVE {events},
{machine_steps}
SELECT r.machine_id, r.ds, CAST(t.ord AS INTEGER) AS ord, t.source, t.event_name, t.target, count(*) AS fires
FROM r JOIN t ON t.machine_id = r.machine_id AND t.source = r.src AND t.event_name = r.event_name
WHERE r.pos > 0 AND r.fired IS NOT NULL
GROUP BY r.machine_id, r.ds, t.ord, t.source, t.event_name, t.target
