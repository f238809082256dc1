WITH {events},
md AS (SELECT ds, group_by, count(*) AS n FROM e GROUP BY ds, group_by),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ds ORDER BY n DESC, group_by COLLATE "C" NULLS LAST) AS rn
           FROM md)
SELECT ds, count(*) AS member_days, sum(n)::BIGINT AS events, max(n) AS max_events,
       any_value(group_by) FILTER (WHERE rn = 1) AS max_member
FROM ranked GROUP BY ds
