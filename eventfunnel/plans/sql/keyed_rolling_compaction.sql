with b as (
    select batch_id, rowkey, max(cells['info']['event_name']) as event_name from keyed_events group by all
), c as (
    select *, lag(event_name) over w as old_event_name, row_number() over w as version
    from b window w as (partition by rowkey order by batch_id)
)
select batch_id, rowkey, case when version = 1 then 'new' else 'changed' end as change, old_event_name, event_name
from c where version = 1 or event_name is distinct from old_event_name
