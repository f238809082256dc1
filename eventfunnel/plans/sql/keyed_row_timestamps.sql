SELECT rowkey, batch_id, CASE WHEN regexp_full_match(rowkey, '\d+m.*')
                              THEN CAST(regexp_extract(rowkey, '^(\d+)m', 1) AS BIGINT) ELSE written_at END AS timestamp
FROM keyed_events
