WITH {keyed_resolved}
SELECT rowkey, CAST(substr(rowkey, 4) AS BIGINT) AS event_ms, cells['info']['event_name'] AS event_name,
       cells['info']['event_time'] AS event_time_text
FROM kr WHERE regexp_full_match(rowkey, 'm42\d{13}')
