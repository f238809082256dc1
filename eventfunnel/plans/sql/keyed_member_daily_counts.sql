WITH k AS (
  SELECT regexp_extract(rowkey, '^(\d{13})m(.*)$', 2) AS member,
         CAST(regexp_extract(rowkey, '^(\d{13})m(.*)$', 1) AS BIGINT) AS ms
  FROM keyed_events WHERE regexp_full_match(rowkey, '\d{13}m.*')
  UNION
  SELECT regexp_extract(rowkey, '^m(.*)(\d{13})$', 1), CAST(regexp_extract(rowkey, '^m(.*)(\d{13})$', 2) AS BIGINT)
  FROM keyed_events WHERE regexp_full_match(rowkey, 'm.*\d{13}'))
SELECT member, strftime(make_timestamp(ms * 1000), '%Y-%m-%d') AS ds, count(*) AS events FROM k GROUP BY 1, 2
