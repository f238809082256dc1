WITH {events}
SELECT ds, count(DISTINCT group_by) AS members, count(*) AS requests FROM e GROUP BY ds
