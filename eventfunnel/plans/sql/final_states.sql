WITH RECURSIVE {events},
{machine_steps}
SELECT machine_id, group_by, ds, arg_max(state, pos) AS state FROM r GROUP BY machine_id, group_by, ds
