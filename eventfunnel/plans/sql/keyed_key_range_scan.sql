WITH {keyed_resolved}
SELECT rowkey, CASE WHEN regexp_full_match(rowkey, '\d+m.*')
                    THEN CAST(regexp_extract(rowkey, '^(\d+)m', 1) AS BIGINT) ELSE written_at END AS timestamp,
       cells['info']['event_name'] AS event_name
FROM kr WHERE rowkey >= '1772600000000' AND rowkey < '1772700000000'
