"""Structured Streaming jobs whose results do not depend on batch boundaries, arrival order or restarts.

Lateness is determined per row from its event time and arrival time. No watermark is used, because it
would silently drop on-time rows when files arrive out of order or a meter's clock runs ahead.
Aggregates with one row per node or file are kept in Spark's state store. State that grows over time
is kept in partitioned tables, and each batch reads and rewrites only the affected partitions.
"""
