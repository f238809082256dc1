WITH k AS (
  SELECT regexp_extract(rowkey, '^(\d{13})m(.*)$', 2) AS member,
         CAST(regexp_extract(rowkey, '^(\d{13})m(.*)$', 1) AS BIGINT) AS event_ms, 'time_first' AS form
  FROM keyed_events WHERE regexp_full_match(rowkey, '\d{13}m.*')
  UNION
  SELECT regexp_extract(rowkey, '^m(.*)(\d{13})$', 1), CAST(regexp_extract(rowkey, '^m(.*)(\d{13})$', 2) AS BIGINT),
         'member_first'
  FROM keyed_events WHERE regexp_full_match(rowkey, 'm.*\d{13}'))
SELECT member, event_ms, min(form) AS present FROM k GROUP BY member, event_ms HAVING count(DISTINCT form) = 1
