WITH {keyed_resolved}
SELECT rowkey, batch_id, written_at, cells FROM kr
