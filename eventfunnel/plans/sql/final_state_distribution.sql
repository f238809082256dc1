WITH RECURSIVE {events},
{machine_steps},
f AS (SELECT machine_id, group_by, ds, arg_max(state, pos) AS state FROM r GROUP BY machine_id, group_by, ds)
SELECT machine_id, ds, state, count(*) AS member_days FROM f GROUP BY machine_id, ds, state
