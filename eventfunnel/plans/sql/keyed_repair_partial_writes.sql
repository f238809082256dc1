with r as (
    select rowkey, batch_id, written_at, cells['info']['event_name'] as event_name,
           case when regexp_full_match(rowkey, '(?s)m.*[0-9]{13}') then rowkey[2:-14]
                when regexp_full_match(rowkey, '(?s)[0-9]{13}m.*') then rowkey[15:] end as member,
           case when rowkey[1] = 'm' then rowkey[-13:] else rowkey[:13] end as digits
    from keyed_events
    qualify row_number() over (partition by rowkey order by batch_id desc, event_name desc nulls last, written_at desc) = 1
), best as (
    select * from r where member is not null
    qualify row_number() over (partition by member, digits
                               order by batch_id desc, event_name desc nulls last, written_at desc) = 1
), twins as (
    select unnest(['m' || member || digits, digits || 'm' || member]) as rowkey, event_name from best
)
select t.rowkey, t.event_name, case when r.rowkey is null then 'added'
                                    when r.event_name is distinct from t.event_name then 'changed' else 'kept' end as repair
from twins t left join r using (rowkey)
union all
select rowkey, event_name, 'kept' from r where member is null
