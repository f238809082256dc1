WITH {keyed_resolved}
SELECT rowkey, CAST(regexp_extract(rowkey, '^(\d{13})m', 1) AS BIGINT) AS timestamp,
       regexp_extract(rowkey, '^\d{13}m(.*)$', 1) AS member, cells['info']['event_name'] AS event_name
FROM kr WHERE regexp_full_match(rowkey, '\d{13}m.*')
  AND CAST(regexp_extract(rowkey, '^(\d{13})m', 1) AS BIGINT) BETWEEN 1772600000000 AND 1773000000000
