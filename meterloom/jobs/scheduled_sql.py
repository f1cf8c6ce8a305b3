"""DuckDB SQL for the expected output of the daily jobs after all dates have been processed."""

from meterloom.jobs.shared_sql import FEED

READING_CORRECTIONS_MERGE = f"""
WITH {FEED}
SELECT node, ts, reading_id, kwh, received_at, first_received_at
FROM current JOIN (SELECT node, ts, min(received_at) AS first_received_at FROM feed GROUP BY ALL) USING (node, ts)
"""

DAILY_QUALITY_RUN = f"""
WITH {FEED},
arrivals AS (SELECT DISTINCT *, received_at::DATE AS run_date FROM feed),
first_seen AS (SELECT node, date_trunc('hour', ts) AS hour, min(run_date) AS seen_on FROM arrivals GROUP BY ALL),
node_runs AS (
    SELECT run_date, node, count(*) AS new_messages, count(*) FILTER (ts < run_date) AS backfilled,
           count(*) FILTER (kwh < 0) AS new_negatives,
           (SELECT date_diff('hour', min(hour), max(hour)) + 1 - count(*) FROM first_seen
            WHERE node = arrivals.node AND seen_on <= run_date) AS missing_hours
    FROM arrivals GROUP BY run_date, node
)
SELECT *, missing_hours - lag(missing_hours, 1, 0) OVER (PARTITION BY node ORDER BY run_date) AS missing_change,
       missing_change > 0 OR new_negatives > 0 AS alert
FROM node_runs
"""
