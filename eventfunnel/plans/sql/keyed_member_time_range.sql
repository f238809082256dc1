WITH {keyed_resolved}
SELECT rowkey, CAST(substr(rowkey, 4) AS BIGINT) AS event_ms, cells['info']['event_name'] AS event_name
FROM kr WHERE regexp_full_match(rowkey, 'm42\d{13}')
  AND CAST(substr(rowkey, 4) AS BIGINT) BETWEEN 1772600000000 AND 1773000000000
