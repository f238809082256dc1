WITH d AS (SELECT DISTINCT rowkey, batch_id, written_at, cells FROM keyed_events),
x AS (SELECT *, cells['info']['event_name'] AS n FROM d),
c AS (SELECT rowkey, arg_max_null(written_at, (batch_id, n IS NOT NULL, n, written_at)) AS w,
             arg_max_null(n, (batch_id, n IS NOT NULL, n, written_at)) AS event_name FROM x GROUP BY rowkey)
SELECT rowkey, CASE WHEN regexp_full_match(rowkey, '\d+m.*')
                    THEN CAST(regexp_extract(rowkey, '^(\d+)m', 1) AS BIGINT) ELSE w END AS timestamp, event_name
FROM c
