SELECT recordid, CAST(count(*) AS INTEGER) AS copies, any_value(requesturi) AS requesturi,
       any_value(requestts) AS requestts, any_value(requestheaders.mmticket2) AS member
FROM request_log GROUP BY recordid
