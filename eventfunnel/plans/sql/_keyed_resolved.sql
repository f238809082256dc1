kd AS (SELECT DISTINCT rowkey, batch_id, written_at, cells FROM keyed_events),
kx AS (SELECT *, cells['info']['event_name'] AS n FROM kd),
kr AS (SELECT rowkey, arg_max_null(batch_id, (batch_id, n IS NOT NULL, n, written_at)) AS batch_id,
              arg_max_null(written_at, (batch_id, n IS NOT NULL, n, written_at)) AS written_at,
              arg_max_null(cells, (batch_id, n IS NOT NULL, n, written_at)) AS cells
       FROM kx GROUP BY rowkey)
