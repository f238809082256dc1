WITH {events},
c AS (SELECT ds, event_name AS requesturi, count(*) AS requests FROM e WHERE event_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ds ORDER BY requests DESC, requesturi COLLATE "C") AS rank FROM c)
SELECT ds, CAST(rank AS INTEGER) AS rank, requesturi, requests FROM r WHERE rank <= 10
