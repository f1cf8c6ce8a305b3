"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from meterloom.jobs.shared_sql import FEED, METER_LINES, zero_runs_cte

_ON_TIME_READINGS = f"""
{FEED},
timely AS (SELECT * FROM feed WHERE received_at <= ts + INTERVAL 48 HOUR),
counting AS (
    SELECT * FROM timely
    QUALIFY row_number() OVER (PARTITION BY node, ts ORDER BY received_at DESC, reading_id DESC) = 1
)
"""

STREAM_FILE_INGEST = f"""
WITH {METER_LINES}
SELECT file_name, count(*) FILTER (is_read) AS accepted, count(*) FILTER (trim(line, ' ') = '') AS blank,
       count(*) - accepted - blank AS rejected, coalesce(sum(kwh) FILTER (is_read), 0) AS total_kwh,
       min(ts) FILTER (is_read) AS first_ts, max(ts) FILTER (is_read) AS last_ts
FROM (SELECT *, ts IS NOT NULL AND len(fields) <= 3 AS is_read FROM lines WHERE line_no > 1) GROUP BY file_name
"""

STREAM_NODE_STATUS = f"""
WITH {FEED}
SELECT node, count(*) AS records, count(*) FILTER (kwh < 0) AS negatives, avg(kwh) AS mean_kwh,
       stddev_samp(kwh) AS std_kwh, max(ts) AS last_ts, last(kwh ORDER BY ts, received_at, reading_id) AS last_kwh,
       max(received_at) AS last_received_at
FROM feed GROUP BY node
"""

# When all input arrives in one batch, deduplication keeps the smallest reading_id for each distinct reading.
STREAM_DEDUPLICATE = f"""
WITH {_ON_TIME_READINGS}
SELECT node, ts, kwh + 0.0 AS kwh, min(reading_id) AS reading_id, arg_min(received_at, reading_id) AS received_at
FROM timely GROUP BY ALL
"""

STREAM_HOURLY_TOTALS = f"""
WITH {_ON_TIME_READINGS}
SELECT date_trunc('hour', ts) AS hour_start, coalesce(sum(kwh), 0) AS total_kwh, count(*) AS readings,
       count(DISTINCT node) AS nodes
FROM counting GROUP BY ALL
"""

STREAM_SILENT_NODES = f"""
WITH {_ON_TIME_READINGS}
SELECT node, ts AS last_seen, lead(ts) OVER (PARTITION BY node ORDER BY ts) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(ts) OVER ())) - epoch_us(ts)) / 3.6e9 AS silent_hours
FROM counting QUALIFY silent_hours > 6
"""

STREAM_ZERO_RUN_ALERTS = f"""
WITH {_ON_TIME_READINGS}, {zero_runs_cte("counting", "reading_id")}
SELECT node, first_ts, alert_ts, last_ts, run_rows, ongoing FROM runs
"""

STREAM_SPIKE_ALERTS = f"""
WITH {FEED},
baselines AS (
    SELECT node, avg(kwh) AS baseline_mean, stddev_samp(kwh) AS baseline_std FROM feed
    WHERE received_at < '2024-04-01' GROUP BY node HAVING count(kwh) >= 24 AND min(kwh) < max(kwh)
)
SELECT DISTINCT reading_id, node, ts, kwh, baseline_mean, baseline_std, (kwh - baseline_mean) / baseline_std AS z_score
FROM feed JOIN baselines USING (node) WHERE received_at >= '2024-04-01' AND abs(z_score) > 3
"""

STREAM_OUTAGE_CONFIRMATION = f"""
WITH {_ON_TIME_READINGS},
signals AS (
    SELECT DISTINCT event_id, bus, event_time FROM grid_states
    WHERE NOT energized AND bus IS NOT NULL AND received_at <= event_time + INTERVAL 48 HOUR
),
counted AS (
    SELECT event_id, bus, event_time, count(DISTINCT reading_id) AS readings,
           count(DISTINCT reading_id) FILTER (kwh <> 0) AS live_readings
    FROM signals LEFT JOIN timely ON node = bus AND ts > event_time AND ts <= event_time + INTERVAL 2 HOUR GROUP BY ALL
)
SELECT *, CASE WHEN readings = 0 THEN 'silent' WHEN live_readings = 0 THEN 'confirmed' ELSE 'contradicted' END
          AS verdict
FROM counted
"""
