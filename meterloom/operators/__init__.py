"""Skew-resistant operators for data dominated by a single node, file or area.

Most take a *series*: a DataFrame with a non-null ``node`` and ``ts``, and a ``kwh`` that is finite
or null. None of them sends all rows of a high-volume node to one task. Windows partitioned by node
receive at most a few rows per hour or day, so their size is bounded by the date range, not the data volume.
For windows partitioned by node and day, high-volume days are pre-aggregated.
"""
