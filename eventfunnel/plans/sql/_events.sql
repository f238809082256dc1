e AS (
  SELECT recordid, group_by, event_name, event_time, strftime(event_time, '%Y-%m-%d') AS ds, mmappver, mmdeviceid, exceptionmsg, requestattribute
  FROM (
    SELECT recordid, exceptionmsg, requestattribute, requestheaders.mmticket2 AS group_by, requesturi AS event_name,
           requestheaders.mmappver AS mmappver, requestheaders.mmdeviceid AS mmdeviceid,
           CASE WHEN regexp_full_match(requestts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
                THEN try_cast(regexp_replace(replace(requestts, 'T', ' '), 'Z$', '') AS TIMESTAMP) END AS event_time
    FROM request_log)
  WHERE event_time IS NOT NULL)
