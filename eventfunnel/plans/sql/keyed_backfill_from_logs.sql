WITH {log_keyed_events}
SELECT rowkey, any_value(ms) AS event_ms, max(event_name) AS event_name FROM lk GROUP BY rowkey
