WITH {keyed_resolved},
f AS (SELECT rowkey, CASE WHEN regexp_full_match(rowkey, '\d+m.*')
                          THEN CAST(regexp_extract(rowkey, '^(\d+)m', 1) AS BIGINT) ELSE written_at END AS timestamp,
             unnest(map_entries(cells)) AS fam FROM kr),
q AS (SELECT rowkey, timestamp, fam.key AS family, unnest(map_entries(fam.value)) AS cell FROM f)
SELECT rowkey, timestamp, family, cell.key AS qualifier, cell.value AS value FROM q
