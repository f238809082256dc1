WITH d AS (SELECT DISTINCT rowkey, batch_id, written_at, cells FROM keyed_events),
x AS (SELECT *, cells['info']['event_name'] AS n, cells['info']['event_time'] AS t FROM d)
SELECT rowkey, arg_max_null(batch_id, (batch_id, n IS NOT NULL, n, written_at)) AS batch_id,
       arg_max_null(written_at, (batch_id, n IS NOT NULL, n, written_at)) AS written_at,
       arg_max_null(t, (batch_id, n IS NOT NULL, n, written_at)) AS event_time_text,
       arg_max_null(n, (batch_id, n IS NOT NULL, n, written_at)) AS event_name,
       CAST(count(*) AS INTEGER) AS versions
FROM x GROUP BY rowkey
