"""Column expressions shared by batch and streaming jobs."""

from eventfunnel.functions.time import day_bucket, epoch_millis, parse_event_time, utc_date, utc_day

__all__ = ["day_bucket", "epoch_millis", "parse_event_time", "utc_date", "utc_day"]
