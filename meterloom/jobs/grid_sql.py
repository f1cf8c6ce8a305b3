"""DuckDB SQL for the results of the area, control system and weather jobs."""

from meterloom.jobs.integration_sql import FORECAST
from meterloom.jobs.quality_sql import DUPLICATE_READINGS
from meterloom.jobs.shared_sql import FEED, NODE_AREAS, scored

_CLEAN_READINGS = f"""
{FEED}, {NODE_AREAS}, {scored("current")},
clean AS (
    SELECT area, node, ts, kwh, date_trunc('hour', ts) AS hour, strftime(ts, '%Y-%m') AS year_month
    FROM scored JOIN node_areas USING (node) WHERE kwh IS NOT NULL AND NOT is_spike
)
"""

OBSERVED_WEATHER = """
observed AS (SELECT DISTINCT *, timezone('Europe/Oslo', timezone('UTC', time_utc)) AS time_local FROM weather_history)
"""

OUTAGES = f"""
{FEED}, {NODE_AREAS},
service AS MATERIALIZED (
    SELECT area, node, hour, live.hour IS NULL AS is_down
    FROM (
        SELECT node, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS hour
        FROM feed GROUP BY node
    )
    JOIN node_areas USING (node)
    LEFT JOIN (SELECT DISTINCT node, date_trunc('hour', ts) AS hour FROM feed WHERE kwh <> 0) AS live USING (node, hour)
),
dark AS (
    SELECT area, hour, epoch(hour) / 3600 - row_number() OVER (PARTITION BY area ORDER BY hour) AS stretch
    FROM service GROUP BY area, hour HAVING count_if(is_down) >= 3 AND 2 * count_if(is_down) >= count(*)
),
stretches AS (
    SELECT area, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours
    FROM dark GROUP BY area, stretch HAVING count(*) >= 2
),
out_throughout AS (
    SELECT area, first_hour, node FROM stretches JOIN service USING (area)
    WHERE is_down AND hour BETWEEN first_hour AND last_hour GROUP BY ALL HAVING count(*) = max(hours)
),
outages AS (
    SELECT area, first_hour, last_hour, hours,
           coalesce(list(node ORDER BY node) FILTER (node IS NOT NULL), []) AS nodes_down
    FROM stretches LEFT JOIN out_throughout USING (area, first_hour) GROUP BY ALL
)
"""

# Only checks the zone's two current UTC offsets, so it is not valid for timestamps that predate the time zone.
READINGS_TO_UTC = f"""
WITH {FEED},
candidates AS (
    SELECT DISTINCT reading_id, node, ts, kwh, ts - INTERVAL 2 HOUR AS summer, ts - INTERVAL 1 HOUR AS winter,
           timezone('Europe/Oslo', timezone('UTC', summer)) = ts AS in_summer,
           timezone('Europe/Oslo', timezone('UTC', winter)) = ts AS in_winter
    FROM feed
)
SELECT reading_id, node, ts, CASE WHEN in_summer THEN summer ELSE winter END AS ts_utc, kwh,
       CASE in_summer::INT + in_winter::INT WHEN 0 THEN 'nonexistent' WHEN 1 THEN 'normal' ELSE 'ambiguous' END
           AS clock_case
FROM candidates
"""

READINGS_WITH_GRID_STATE = f"""
WITH {FEED}
SELECT node, ts, kwh, event_id, event_time, CASE WHEN isfinite(voltage_pu) THEN voltage_pu END AS voltage_pu, energized
FROM current LEFT JOIN grid_states ON bus = node AND event_time BETWEEN ts - INTERVAL 24 HOUR AND ts
QUALIFY row_number() OVER (PARTITION BY node, ts ORDER BY event_time DESC, event_id DESC) = 1
"""

SPIKE_DELIVERY_TRACE = f"""
WITH {FEED}, {scored("current")}, repeats AS ({DUPLICATE_READINGS}), states AS ({READINGS_WITH_GRID_STATE})
SELECT *, 1000 * spikes / value_count AS spikes_per_1000,
       spikes_per_1000 / nullif(1000 * sum(spikes) OVER () / sum(value_count) OVER (), 0) AS relative_rate
FROM (
    SELECT CASE WHEN kind IS NOT NULL THEN kind WHEN received_at < ts THEN 'early'
                WHEN received_at > ts + INTERVAL 6 HOUR THEN 'late' ELSE 'on_time' END AS delivery,
           CASE WHEN energized IS NULL THEN 'unknown' WHEN NOT energized THEN 'de_energized'
                WHEN isfinite(vmin) AND voltage_pu < vmin OR isfinite(vmax) AND voltage_pu > vmax THEN 'out_of_band'
                ELSE 'energized' END AS grid_state,
           count(DISTINCT node) AS nodes, count(*) AS value_count, count(*) FILTER (is_spike) AS spikes
    FROM scored JOIN states USING (node, ts) LEFT JOIN repeats USING (node, ts) LEFT JOIN buses ON bus_i = node
    WHERE scored.kwh IS NOT NULL GROUP BY ALL
)
"""

VOLTAGE_BAND_VIOLATIONS = f"""
WITH {FEED},
bus_days AS (
    SELECT bus, event_time::DATE AS day, count(*) AS events,
           count(*) FILTER (isfinite(vmin) AND voltage_pu < vmin) AS low_events,
           count(*) FILTER (isfinite(vmax) AND voltage_pu > vmax) AS high_events,
           min(voltage_pu) AS min_voltage_pu, max(voltage_pu) AS max_voltage_pu
    FROM (SELECT DISTINCT * FROM grid_states) JOIN buses ON bus = bus_i
    WHERE event_time IS NOT NULL AND energized AND isfinite(voltage_pu) GROUP BY ALL
)
SELECT *, (SELECT sum(kwh) FROM current WHERE node = bus AND ts::DATE = day) AS day_kwh
FROM bus_days WHERE low_events + high_events > 0
"""

AREA_OUTAGE_WINDOWS = f"WITH {OUTAGES} SELECT * FROM outages"

PROSUMER_FEED_IN = f"""
WITH {FEED}, {NODE_AREAS},
placed AS (
    SELECT *, strftime(ts, '%Y-%m') AS year_month FROM current JOIN node_areas USING (node) WHERE kwh IS NOT NULL
),
exports AS (
    SELECT area, year_month FROM placed GROUP BY area, year_month, date_trunc('hour', ts) HAVING round(sum(kwh), 3) < 0
)
SELECT area, year_month, count(DISTINCT node) AS prosumers, sum(greatest(kwh, 0)) AS drawn_kwh,
       sum(greatest(-kwh, 0)) AS fed_in_kwh,
       (SELECT count(*) FROM exports WHERE area = placed.area AND year_month = placed.year_month) AS export_hours
FROM placed JOIN node_registry USING (node) WHERE prosumer GROUP BY area, year_month
"""

AREA_MONTHLY_TREND = f"""
WITH {_CLEAN_READINGS},
months AS (
    SELECT area, year_month, date_trunc('month', ts) AS month, sum(kwh) AS total_kwh, count(DISTINCT node) AS nodes
    FROM clean WHERE kwh >= 0 GROUP BY ALL
)
SELECT this.* EXCLUDE (month), this.total_kwh / this.nodes AS kwh_per_node,
       100 * (this.total_kwh / nullif(previous.total_kwh, 0) - 1) AS change_pct
FROM months AS this
LEFT JOIN months AS previous ON previous.area = this.area AND previous.month = this.month - INTERVAL 1 MONTH
"""

AREA_NODE_ROLLUP = f"""
WITH {FEED}, {NODE_AREAS},
placed AS (SELECT * FROM current LEFT JOIN node_areas USING (node) WHERE kwh IS NOT NULL),
levels AS (
    SELECT 'node' AS level, area, node, sum(kwh) AS total_kwh, count(*) AS readings,
           sum(total_kwh) OVER (PARTITION BY area) AS parent_kwh
    FROM placed GROUP BY area, node
    UNION ALL SELECT 'area', area, NULL, sum(kwh), count(*), sum(sum(kwh)) OVER () FROM placed GROUP BY area
    UNION ALL SELECT 'grid', NULL, NULL, sum(kwh), count(*), NULL FROM placed HAVING count(*) > 0
)
SELECT * EXCLUDE (parent_kwh), CASE WHEN round(parent_kwh, 3) <> 0 THEN 100 * total_kwh / parent_kwh END AS share_pct
FROM levels
"""

AREA_PEAK_COINCIDENCE = f"""
WITH {_CLEAN_READINGS},
node_loads AS (SELECT area, year_month, node, hour, sum(kwh) AS kwh FROM clean GROUP BY ALL),
area_peaks AS (
    SELECT area, year_month, first(hour ORDER BY round(kwh, 3) DESC, hour) AS peak_hour,
           first(kwh ORDER BY round(kwh, 3) DESC, hour) AS peak_kwh, avg(kwh) AS mean_kwh
    FROM (SELECT area, year_month, hour, sum(kwh) AS kwh FROM clean GROUP BY ALL) GROUP BY ALL
),
node_peaks AS (
    SELECT area, year_month, sum(kwh) AS node_peaks_kwh
    FROM (SELECT area, year_month, node, max(kwh) AS kwh FROM node_loads GROUP BY ALL) GROUP BY ALL
)
SELECT *, CASE WHEN round(node_peaks_kwh, 3) > 0 THEN peak_kwh / node_peaks_kwh END AS coincidence
FROM area_peaks JOIN node_peaks USING (area, year_month)
"""

AREA_LOAD_PROFILE = f"""
WITH {_CLEAN_READINGS}
SELECT area, CASE WHEN isodow(hour) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, hour(hour)::INT AS hour_of_day,
       count(*) AS days, avg(kwh) AS mean_kwh, median(kwh) AS median_kwh, max(kwh) AS max_kwh
FROM (SELECT area, hour, sum(kwh) AS kwh FROM clean GROUP BY ALL) GROUP BY ALL
"""

WEATHER_CONSUMPTION_HOURLY = f"""
WITH {FEED}, {NODE_AREAS}, {OBSERVED_WEATHER}
SELECT *
FROM (
    SELECT area, date_trunc('hour', ts) AS hour_start, coalesce(sum(kwh), 0) AS total_kwh, count(DISTINCT node) AS nodes
    FROM current JOIN node_areas USING (node) GROUP BY ALL
)
LEFT JOIN (
    SELECT area, date_trunc('hour', time_local) AS hour_start,
           avg(air_temp_c) FILTER (isfinite(air_temp_c)) AS air_temp_c,
           avg(wind_speed_ms) FILTER (isfinite(wind_speed_ms)) AS wind_speed_ms,
           avg(relative_humidity_pct) FILTER (isfinite(relative_humidity_pct)) AS relative_humidity_pct,
           avg(cloud_cover_pct) FILTER (isfinite(cloud_cover_pct)) AS cloud_cover_pct
    FROM observed GROUP BY ALL
) USING (area, hour_start)
"""

FORECAST_HOURLY_GRID = f"""
WITH {FORECAST},
newest AS (
    SELECT forecast.* FROM forecast JOIN weather_payloads USING (payload_id, area)
    QUALIFY rank() OVER (PARTITION BY area ORDER BY fetched_at DESC, payload_id DESC) = 1
),
steps AS (
    SELECT area, unnest(generate_series(min(time_utc), max(time_utc), INTERVAL 1 HOUR)) AS step
    FROM newest GROUP BY area
)
SELECT area, step AS time_utc, timezone('Europe/Oslo', timezone('UTC', step)) AS time_local, payload_id,
       newest.time_utc AS source_time_utc, air_temp_c, wind_speed_ms, relative_humidity_pct, cloud_cover_pct
FROM steps JOIN newest USING (area) WHERE newest.time_utc <= step
QUALIFY row_number() OVER (PARTITION BY area, step ORDER BY newest.time_utc DESC, position DESC) = 1
"""

TEMPERATURE_SENSITIVITY = f"""
WITH {_CLEAN_READINGS}, {OBSERVED_WEATHER}
SELECT node, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN max(y) - min(y) > 1e-12 THEN corr(y, x) END AS correlation
FROM (SELECT area, node, ts::DATE AS day, avg(kwh) AS y FROM clean GROUP BY ALL)
JOIN (
    SELECT area, time_local::DATE AS day, avg(air_temp_c) AS x FROM observed WHERE isfinite(air_temp_c) GROUP BY ALL
) USING (area, day)
GROUP BY node HAVING count(*) >= 14 AND max(x) - min(x) > 1e-12
"""
