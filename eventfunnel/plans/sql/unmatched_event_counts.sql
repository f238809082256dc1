WITH RECURSIVE {events},
{machine_steps}
SELECT machine_id, src AS source, event_name, count(*) AS events
FROM r WHERE pos > 0 AND fired IS NULL GROUP BY machine_id, src, event_name
