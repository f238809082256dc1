WITH {events},
s AS (SELECT group_by, date_trunc('second', event_time) AS sec, count(*) AS n FROM e
      WHERE group_by IS NOT NULL GROUP BY 1, 2)
SELECT group_by, count(*) FILTER (WHERE n > 20) AS bursts, max(n) AS max_per_second, sum(n)::BIGINT AS requests
FROM s GROUP BY group_by HAVING count(*) FILTER (WHERE n > 20) > 0
