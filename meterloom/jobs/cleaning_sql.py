"""DuckDB reference queries for the cleaning, billing and export jobs."""

from meterloom.jobs.shared_sql import (
    FEED,
    NODE_AREAS,
    round_half_even_sql,
    hourly_grid_cte,
    zero_runs_cte,
    scored,
)

_NEIGHBOUR_WINDOWS = """
WINDOW earlier AS (PARTITION BY node ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       later AS (PARTITION BY node ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

# The `lined` CTE extends `points` (node, ts, good) with linear interpolation between the nearest non-null values.
_INTERPOLATION_CTE = f"""
lined AS (
    SELECT *, last_value(good IGNORE NULLS) OVER earlier AS y0, first_value(good IGNORE NULLS) OVER later AS y1,
           max(epoch_us(ts)) FILTER (good IS NOT NULL) OVER earlier AS x0,
           min(epoch_us(ts)) FILTER (good IS NOT NULL) OVER later AS x1,
           y0 + (y1 - y0) * (epoch_us(ts) - x0) / nullif(x1 - x0, 0) AS on_line, (x1 - x0) / 3.6e9 <= 25 AS is_short
    FROM points {_NEIGHBOUR_WINDOWS}
)
"""

_FLAGGED_CTE = f"""
{scored("current")}, {zero_runs_cte("current", "reading_id")},
flagged AS (
    SELECT node, ts, reading_id, kwh, is_spike,
           CASE WHEN kwh IS NULL THEN 'no_value' WHEN kwh < 0 THEN 'negative'
                WHEN EXISTS (FROM runs WHERE node = scored.node AND ts BETWEEN first_ts AND last_ts) THEN 'zero_run'
                WHEN is_spike THEN 'spike' ELSE 'valid' END AS flag
    FROM scored
)
"""

NODE_DAILY_SERIES = f"""
WITH {FEED}
SELECT node, ts::DATE AS day, count(*) AS readings, coalesce(sum(kwh), 0) AS total_kwh, min(kwh) AS min_kwh,
       max(kwh) AS max_kwh, first(ts ORDER BY kwh DESC, ts) FILTER (kwh IS NOT NULL) AS max_ts
FROM current GROUP BY ALL
"""

SPIKE_INTERPOLATION = f"""
WITH {FEED}, {scored("current")},
points AS (SELECT *, CASE WHEN NOT is_spike THEN kwh END AS good FROM scored), {_INTERPOLATION_CTE}
SELECT node, ts, kwh, CASE WHEN is_spike THEN coalesce(on_line, y0, y1) ELSE kwh END AS clean_kwh, is_spike AS replaced
FROM lined
"""

GAP_IMPUTATION = f"""
WITH {FEED},
measured AS (SELECT node, date_trunc('hour', ts) AS ts, sum(kwh) AS good FROM current WHERE kwh NOT NULL GROUP BY ALL),
{hourly_grid_cte("measured")},
points AS (SELECT * FROM grid LEFT JOIN measured USING (node, ts)), {_INTERPOLATION_CTE}
SELECT node, ts AS hour_start, coalesce(good, CASE WHEN is_short THEN on_line END) AS kwh,
       CASE WHEN good IS NOT NULL THEN 'measured' WHEN is_short THEN 'interpolated' ELSE 'unfilled' END AS origin
FROM lined
"""

ITERATIVE_SPIKE_CLIPPING = f"""
WITH RECURSIVE {FEED},
passes AS (
    SELECT 0 AS pass, node, kwh FROM current WHERE kwh IS NOT NULL
    UNION ALL
    SELECT pass + 1, node, kwh FROM passes WHERE pass < 10 WINDOW per_node AS (PARTITION BY node)
    QUALIFY min(kwh) OVER per_node = max(kwh) OVER per_node
         OR abs(kwh - avg(kwh) OVER per_node) <= (3 + 1e-10) * stddev_samp(kwh) OVER per_node
),
levels AS (SELECT pass, node, count(*) AS size, avg(kwh) AS mean, stddev_samp(kwh) AS std FROM passes GROUP BY ALL)
SELECT node, (count(DISTINCT size) - 1)::INT AS rounds, max(size) - max(size) FILTER (pass = 1) AS first_round_dropped,
       max(size) - min(size) AS dropped, min(size) AS kept, max(mean) FILTER (pass = 10) AS clean_mean,
       max(std) FILTER (pass = 10) AS clean_std
FROM levels GROUP BY node
"""

TOTALS_EXCLUDING_GAPPY_NODES = f"""
WITH {FEED}, {hourly_grid_cte("current")},
verdicts AS (SELECT node, 20 * count(*) FILTER (is_missing) <= count(*) AS included FROM grid GROUP BY node)
SELECT date_trunc('hour', ts) AS hour_start, coalesce(sum(kwh) FILTER (included), 0) AS total_kwh,
       count(DISTINCT node) FILTER (included) AS nodes, coalesce(sum(kwh) FILTER (NOT included), 0) AS excluded_kwh,
       count(DISTINCT node) FILTER (NOT included) AS excluded_nodes
FROM current JOIN verdicts USING (node) GROUP BY ALL
"""

BILLING_MONTH_TOTALS = f"""
WITH {FEED}, {scored("current")}, {hourly_grid_cte("current")},
months AS (
    SELECT node, strftime(ts, '%Y-%m') AS year_month, coalesce(sum(kwh) FILTER (NOT held), 0) AS billable_kwh,
           coalesce(sum(kwh) FILTER (held), 0) AS held_kwh, count(*) FILTER (held) AS held_readings
    FROM (SELECT *, kwh IS NULL OR kwh < 0 OR is_spike AS held FROM scored) GROUP BY ALL
),
gaps AS (SELECT node, strftime(ts, '%Y-%m') AS year_month, count(*) AS hours FROM grid WHERE is_missing GROUP BY ALL)
SELECT months.*, coalesce(hours, 0) AS missing_hours, held_readings = 0 AND missing_hours = 0 AS ready
FROM months LEFT JOIN gaps USING (node, year_month)
"""

BILLING_ADJUSTMENTS = f"""
WITH {FEED},
closed AS (
    SELECT node, year_month, {round_half_even_sql("billable_kwh", 3)} AS final_kwh,
           strptime(year_month, '%Y-%m') + INTERVAL 1 MONTH AS closed_at
    FROM ({BILLING_MONTH_TOTALS}) WHERE closed_at <= (SELECT max(received_at) FROM readings)
),
known AS (
    SELECT row(node, year_month) AS node, strftime(ts, '%Y-%m') = year_month AS in_month, kwh
    FROM closed JOIN feed USING (node) WHERE received_at < closed_at
    QUALIFY row_number() OVER (PARTITION BY feed.node, year_month, ts ORDER BY received_at DESC, reading_id DESC) = 1
),
{scored("known")},
billed AS (SELECT node AS invoice, sum(kwh) AS kwh FROM scored WHERE in_month AND kwh >= 0 AND NOT is_spike GROUP BY 1)
SELECT node, year_month, {round_half_even_sql("coalesce(kwh, 0)", 3)} AS billed_kwh, final_kwh,
       round(final_kwh - billed_kwh, 3) AS adjustment_kwh,
       CASE sign(adjustment_kwh) WHEN 1 THEN 'charge' WHEN -1 THEN 'credit' ELSE 'none' END AS action,
       (SELECT count(DISTINCT reading_id) FROM feed
        WHERE node = closed.node AND strftime(ts, '%Y-%m') = year_month AND received_at >= closed_at) AS late_messages
FROM closed LEFT JOIN billed ON invoice = row(node, year_month)
"""

REGULATORY_EXPORT = f"""
WITH {FEED}, {_FLAGGED_CTE}, {hourly_grid_cte("current")}
SELECT node, ts, strftime(ts, '%Y-%m') AS year_month, reading_id, kwh, flag
FROM (FROM flagged UNION ALL BY NAME SELECT node, ts, 'missing' AS flag FROM grid WHERE is_missing)
"""

REGULATOR_SUBMISSION = f"""
WITH {FEED}, {_FLAGGED_CTE}, {NODE_AREAS},
judged AS (
    SELECT *, timezone('UTC', timezone('Europe/Oslo', ts)) AS later_utc, later_utc - INTERVAL 1 HOUR AS earlier_utc,
           CASE WHEN timezone('Europe/Oslo', timezone('UTC', earlier_utc)) = ts
                THEN earlier_utc ELSE later_utc END AS ts_utc,
           timezone('Europe/Oslo', timezone('UTC', ts_utc)) = ts AS is_real,
           CASE WHEN NOT is_real THEN NULL WHEN kwh < 0 AND prosumer IS NOT TRUE THEN 1 WHEN kwh IS NULL THEN 2
                WHEN abs(kwh) > if(isfinite(max_kwh) AND max_kwh > 0, max_kwh, 1000) THEN 3
                WHEN is_spike THEN 4 END AS refusal,
           CASE WHEN ts < commissioned_on THEN 5 WHEN NOT is_real THEN 6 WHEN flag = 'zero_run' THEN 7 END AS note
    FROM flagged JOIN node_registry USING (node)
),
delivered AS (
    SELECT node, date_trunc('hour', ts_utc) AS ts,
           CASE WHEN count(refusal) = 0 THEN sum(kwh) FILTER (is_real) END AS good,
           sum(greatest(kwh, 0)) FILTER (is_real) AS drawn, sum(greatest(-kwh, 0)) FILTER (is_real) AS fed_in,
           ['negative', 'no_value', 'implausible', 'spike', 'trial', 'clock_change', 'zero_run'][
               min(coalesce(refusal, note))] AS noted
    FROM judged GROUP BY 1, 2
),
{hourly_grid_cte("delivered")},
points AS (SELECT * FROM grid LEFT JOIN delivered USING (node, ts)), {_INTERPOLATION_CTE},
settled AS (
    SELECT *, coalesce(good, CASE WHEN is_short THEN on_line END) AS kwh,
           timezone('Europe/Oslo', timezone('UTC', ts)) AS local_ts
    FROM lined JOIN node_areas USING (node) JOIN node_registry USING (node)
)
SELECT area, node, ts AS start_utc, strftime(local_ts, '%Y-%m') AS year_month,
       CASE WHEN good IS NOT NULL THEN drawn WHEN kwh < 0 THEN 0 ELSE kwh END AS drawn_kwh,
       CASE WHEN good IS NOT NULL THEN fed_in WHEN kwh >= 0 THEN 0 ELSE -kwh END AS fed_in_kwh,
       CASE WHEN good IS NOT NULL THEN 'measured' WHEN is_short THEN 'estimated' ELSE 'missing' END AS quality,
       coalesce(noted, CASE WHEN good IS NOT NULL THEN NULL
                            WHEN local_ts = lag(local_ts) OVER (PARTITION BY node ORDER BY ts) THEN 'clock_change'
                            WHEN local_ts < commissioned_on THEN 'deployment_gap'
                            WHEN is_short THEN 'transmission_error' ELSE 'meter_fault' END) AS remark
FROM settled
"""
