WITH RECURSIVE {events},
{machine_steps}
SELECT machine_id, group_by, ds, CAST(pos AS INTEGER) AS pos, event_name, event_time, src AS source, fired AS target
FROM r WHERE pos > 0 AND fired IS NOT NULL
