WITH x AS (
  SELECT CASE WHEN regexp_full_match(requestts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
              THEN try_cast(regexp_replace(replace(requestts, 'T', ' '), 'Z$', '') AS TIMESTAMP) END AS t,
         requesturi, requestheaders.mmticket2 AS member FROM request_log),
y AS (SELECT 'null_time' AS reason, count(*) FILTER (WHERE t IS NULL) AS rows FROM x
      UNION ALL SELECT 'null_name', count(*) FILTER (WHERE requesturi IS NULL) FROM x
      UNION ALL SELECT 'null_member', count(*) FILTER (WHERE member IS NULL) FROM x
      UNION ALL SELECT 'not_13_digit_ms', count(*) FILTER (WHERE t IS NOT NULL
                       AND NOT epoch_ms(t) BETWEEN 1000000000000 AND 9999999999999) FROM x)
SELECT reason, rows FROM y WHERE rows > 0
