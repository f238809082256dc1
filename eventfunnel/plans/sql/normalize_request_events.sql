WITH {events}
SELECT group_by, event_name, event_time, ds FROM e
