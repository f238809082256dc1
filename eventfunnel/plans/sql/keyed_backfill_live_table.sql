WITH {keyed_resolved}, {log_keyed_events},
added AS (SELECT rowkey, CAST(any_value(ms) AS VARCHAR) AS event_time_text, max(event_name) AS event_name
          FROM lk GROUP BY rowkey)
SELECT * FROM added
UNION ALL
SELECT rowkey, cells['info']['event_time'], cells['info']['event_name'] FROM kr ANTI JOIN added USING (rowkey)
