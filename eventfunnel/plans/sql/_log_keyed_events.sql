le AS (SELECT requestheaders.mmticket2 AS member, requesturi AS event_name, epoch_ms(event_time) AS ms, ds
       FROM (SELECT requestheaders, requesturi,
                    CASE WHEN regexp_full_match(requestts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
                         THEN try_cast(regexp_replace(replace(requestts, 'T', ' '), 'Z$', '') AS TIMESTAMP)
                    END AS event_time,
                    substr(requestts, 1, 10) AS ds
             FROM request_log)
       WHERE event_time IS NOT NULL AND requesturi IS NOT NULL AND requestheaders.mmticket2 IS NOT NULL
         AND epoch_ms(event_time) BETWEEN 1000000000000 AND 9999999999999),
lk AS (SELECT CAST(ms AS VARCHAR) || 'm' || member AS rowkey, ms, event_name, ds FROM le
       UNION ALL
       SELECT 'm' || member || CAST(ms AS VARCHAR), ms, event_name, ds FROM le)
