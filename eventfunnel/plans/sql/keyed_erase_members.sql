select rowkey, batch_id, written_at, cells from keyed_events
where not regexp_full_match(rowkey, '(?s)m(42|7)[0-9]{13}') and not regexp_full_match(rowkey, '(?s)[0-9]{13}m(42|7)')
