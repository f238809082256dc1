WITH RECURSIVE {events},
{funnel1}
SELECT group_by, ds, st.steps[1:depth] AS states FROM fd, st WHERE depth >= 1
