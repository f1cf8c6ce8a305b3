"""DuckDB SQL for the expected output of the feed quality jobs."""

from meterloom.jobs.shared_sql import (
    FEED,
    round_half_even_sql,
    hourly_grid_cte,
    zero_runs_cte,
    scored,
)

_READINGS_WITH_LIMITS = """
limited AS (
    SELECT feed.*, coalesce(isfinite(max_kwh) AND max_kwh > 0, false) AS is_registered,
           CASE WHEN is_registered THEN max_kwh ELSE 1000 END AS limit_kwh
    FROM feed LEFT JOIN node_registry USING (node)
)
"""

NODE_QUALITY_CHECKS = f"""
WITH {FEED}, {scored("feed")}, {hourly_grid_cte("feed")}, {zero_runs_cte("feed", "reading_id")}
SELECT *, CASE WHEN missing_hours + negatives + spikes + zero_runs > 0 THEN 'ANOMALY' ELSE 'OK' END AS status
FROM (
    SELECT node, count(*) AS records,
           (SELECT count(*) FROM grid WHERE grid.node = scored.node AND is_missing) AS missing_hours,
           count(*) FILTER (kwh < 0) AS negatives, count(*) FILTER (is_spike) AS spikes,
           max(kwh) FILTER (is_spike) AS max_spike_kwh,
           (SELECT count(*) FROM runs WHERE runs.node = scored.node) AS zero_runs
    FROM scored GROUP BY node
)
"""

FEED_NULL_PROFILE = f"""
WITH filled AS (
    SELECT 'readings' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (nullif(isfinite(kwh), false) AS kwh) FROM readings)
    UNION ALL BY NAME
    SELECT 'grid_states' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (nullif(isfinite(voltage_pu), false) AS voltage_pu) FROM grid_states)
    UNION ALL BY NAME
    SELECT 'weather_history' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT area, time_utc, nullif(isfinite(COLUMNS(* EXCLUDE (area, time_utc))), false) FROM weather_history)
)
SELECT dataset, column_name, row_count, row_count - present AS missing,
       {round_half_even_sql("100 * missing / nullif(row_count, 0)", 1)} AS missing_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE present)
"""

MISSING_TIMESTAMPS = f"WITH {FEED}, {hourly_grid_cte('feed')} SELECT node, ts AS missing_ts FROM grid WHERE is_missing"

GAP_INTERVALS = f"""
WITH {FEED}, {hourly_grid_cte("feed")},
gaps AS (
    SELECT node, min(ts) AS first_missing, max(ts) AS last_missing, count(*) AS hours
    FROM (SELECT *, count(*) FILTER (NOT is_missing) OVER (PARTITION BY node ORDER BY ts) AS gap FROM grid)
    WHERE is_missing GROUP BY node, gap
)
SELECT gaps.*, CASE WHEN first_missing < commissioned_on THEN 'deployment_gap'
                    WHEN hours > 24 THEN 'meter_fault' ELSE 'transmission_error' END AS reason
FROM gaps LEFT JOIN node_registry USING (node)
"""

GAP_TREND = f"""
WITH {FEED}, {hourly_grid_cte("feed")},
months AS (
    SELECT node, strftime(ts, '%Y-%m') AS year_month, count(*) AS expected_hours,
           count(*) FILTER (is_missing) AS missing_hours
    FROM grid GROUP BY ALL
)
SELECT *, missing_hours - lag(missing_hours) OVER in_order AS missing_change,
       coalesce(lag(missing_hours) OVER in_order = 0 AND missing_hours > 0, false) AS newly_gapping
FROM months WINDOW in_order AS (PARTITION BY node ORDER BY year_month)
"""

NEGATIVE_READINGS = f"""
WITH {FEED}
SELECT DISTINCT reading_id, node, ts, kwh, count(*) OVER (PARTITION BY reading_id) AS copies,
       count(*) OVER (PARTITION BY node) AS node_negatives
FROM feed WHERE kwh < 0
"""

NEGATIVE_SIGN_CLASSES = f"""
WITH {FEED}
SELECT node, CASE WHEN kwh IS NULL THEN 'no_value' WHEN kwh > 0 THEN 'consumption' WHEN kwh = 0 THEN 'zero'
                  WHEN prosumer THEN 'feed_in' ELSE 'invalid_negative' END AS sign_class,
       count(*) AS readings, coalesce(sum(kwh), 0) AS total_kwh, min(ts) AS first_ts, max(ts) AS last_ts
FROM current LEFT JOIN node_registry USING (node) GROUP BY ALL
"""

SPIKE_READINGS = f"""
WITH {FEED}, {scored("feed")}
SELECT DISTINCT reading_id, node, ts, kwh, node_mean, node_std, z_score FROM scored WHERE is_spike
"""

UPWARD_SPIKE_PREVIEW = f"""
WITH {FEED}, {scored("feed")}
SELECT node, (row_number() OVER (PARTITION BY node ORDER BY ts, reading_id))::INT AS position, ts, kwh, z_score,
       count(*) OVER (PARTITION BY node) AS node_spikes, max(kwh) OVER (PARTITION BY node) AS worst_kwh
FROM scored WHERE z_score > 3 QUALIFY position <= 10
"""

ROLLING_SPIKE_QUEUE = f"""
WITH {FEED}
SELECT node, ts, reading_id, kwh, count(*) OVER history AS history_count, avg(kwh) OVER history AS rolling_mean,
       stddev_samp(kwh) OVER history AS rolling_std
FROM current WHERE kwh IS NOT NULL
WINDOW history AS (
    PARTITION BY node ORDER BY ts RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY history_count >= 24 AND min(kwh) OVER history < max(kwh) OVER history
    AND abs(kwh - rolling_mean) > 3 * rolling_std
"""

SPIKE_SOURCE_TRACE = f"""
WITH {FEED}, {scored("current")}
SELECT *, 1000 * spikes / value_count AS spikes_per_1000,
       spikes_per_1000 / nullif(1000 * sum(spikes) OVER () / sum(value_count) OVER (), 0) AS relative_rate
FROM (
    SELECT coalesce(firmware, 'unknown') AS firmware, count(DISTINCT node) AS nodes,
           count(DISTINCT node) FILTER (is_spike) AS nodes_with_spikes, count(*) AS value_count,
           count(*) FILTER (is_spike) AS spikes
    FROM scored LEFT JOIN node_registry USING (node) WHERE kwh IS NOT NULL GROUP BY ALL
)
"""

ZERO_RUNS = f"WITH {FEED}, {zero_runs_cte('feed', 'reading_id')} SELECT * EXCLUDE (alert_ts) FROM runs"

ZERO_RUN_INSPECTIONS = f"""
WITH {FEED}, {zero_runs_cte("feed", "reading_id")},
matched AS (
    SELECT node, first_reading_id, first_ts, last_ts, (
        SELECT coalesce(list_sort(list(DISTINCT ticket_id)), []) FROM fault_tickets
        WHERE node = runs.node AND cause IS DISTINCT FROM 'no_fault' AND started_at <= last_ts
          AND (ended_at IS NULL OR ended_at >= first_ts AND ended_at >= started_at)
    ) AS ticket_ids
    FROM runs
)
SELECT matched.*,
       CASE WHEN len(ticket_ids) > 0 THEN 'explained' WHEN customer_active THEN 'inspect' ELSE 'none' END AS action
FROM matched LEFT JOIN node_registry USING (node)
"""

DUPLICATE_READINGS = f"""
WITH {FEED}
SELECT node, ts, count(*) AS row_count, count(DISTINCT reading_id) AS messages,
       count(DISTINCT kwh + 0.0) + bool_or(kwh IS NULL)::INT AS distinct_values,
       min(kwh) AS min_kwh, max(kwh) AS max_kwh,
       CASE WHEN distinct_values > 1 THEN 'conflict' WHEN messages > 1 THEN 'resent' ELSE 'redelivered' END AS kind
FROM feed GROUP BY node, ts HAVING count(*) > 1
"""

PLAUSIBLE_RANGE_CHECK = f"""
WITH {FEED}, {_READINGS_WITH_LIMITS}
SELECT DISTINCT reading_id, node, ts, kwh, limit_kwh,
       CASE WHEN is_registered THEN 'registry' ELSE 'default' END AS limit_source,
       CASE WHEN kwh > limit_kwh THEN 'high' WHEN kwh < -limit_kwh THEN 'low' END AS direction
FROM limited WHERE direction IS NOT NULL
"""

NODE_TIMELINESS = f"""
WITH {FEED},
delays AS (SELECT DISTINCT reading_id, node, ts, (epoch_us(received_at) - epoch_us(ts)) / 3.6e9 AS delay FROM feed),
nodes AS (
    SELECT node, count(delay) AS messages, count(*) FILTER (delay > 6) AS late_messages,
           count(*) FILTER (delay < 0) AS early_messages, max(delay) AS max_delay_hours, max(ts) AS last_ts
    FROM delays FULL JOIN node_registry USING (node) GROUP BY node
)
SELECT *, CASE WHEN messages = 0 THEN 'never_reported' WHEN silent_hours > 6 THEN 'stale' ELSE 'current' END AS status
FROM (
    SELECT *, ((SELECT epoch_us(max(received_at)) FROM readings) - epoch_us(last_ts)) / 3.6e9 AS silent_hours FROM nodes
)
"""

QUALITY_SCORECARD = f"""
WITH {FEED}, {_READINGS_WITH_LIMITS}, {hourly_grid_cte("feed")}
SELECT node, (SELECT avg((NOT is_missing)::INT) FROM grid WHERE grid.node = limited.node) AS completeness,
       count(DISTINCT reading_id) FILTER (kwh >= 0) / count(DISTINCT reading_id) AS validity,
       count(DISTINCT ts) / count(DISTINCT reading_id) AS consistency,
       count(DISTINCT reading_id) FILTER (abs(kwh) <= limit_kwh)
           / nullif(count(DISTINCT reading_id) FILTER (kwh IS NOT NULL), 0) AS accuracy,
       count(DISTINCT reading_id) FILTER (received_at <= ts + INTERVAL 6 HOUR)
           / count(DISTINCT reading_id) AS timeliness,
       count(DISTINCT reading_id) / count(*) AS uniqueness
FROM limited GROUP BY node
"""
