"""eventfunnel: user-journey analytics over HTTP request logs on Spark.

The library turns raw request records (batch tables or message streams) into
canonical events ``(group_by, ds, event_time, event_name)``, runs ordered funnels
and general state machines over each member's daily sequence, and stores events
in a keyed Parquet table that can be read by member or by time range.

Every operator is a plain function from DataFrame to DataFrame built from Spark's
own functions; no event data is collected to the driver, only size-checked
configuration tables (funnel step lists, state machine definitions, the Avro
schema) and small summaries such as convergence bounds.
"""

__version__ = "0.1.0"
