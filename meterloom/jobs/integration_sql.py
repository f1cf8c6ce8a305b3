"""DuckDB SQL for the results of the consumption, weather, national and dashboard jobs."""

from meterloom.jobs.scan_sql import REPORT
from meterloom.jobs.shared_sql import METER_LINES, round_half_even_sql

_HOURLY_TOTALS = """
hourly AS (
    SELECT ts, coalesce(sum(kwh), 0) AS total_kwh, strftime(ts, '%Y-%m') AS year_month FROM reading_lines GROUP BY ts
)
"""

_NATIONAL_BALANCE = r"""
response AS (
    SELECT string_split(body, chr(10)) AS body_lines FROM national_payloads
    WHERE regexp_matches(body, '^\s*[^\s<]') ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
),
cells AS (
    SELECT trim(unnest(string_split(header, ',')), ' ') AS label, trim(unnest(string_split(line, ',')), ' ') AS cell
    FROM (SELECT body_lines[1] AS header, unnest(body_lines[2:]) AS line FROM response)
),
balance AS (
    SELECT left(label, length(label) - 5) AS metric, try_cast(right(label, 4) AS INT) AS year,
           avg(try_cast(cell AS DOUBLE)) AS gwh
    FROM cells
    WHERE label NOT ILIKE '%unnamed%' AND regexp_matches(label, ' \d{4}$') AND regexp_full_match(cell, '-?\d+(\.\d+)?')
    GROUP BY ALL
)
"""

_ANNUAL_TOTALS = f"""
{METER_LINES}, {_HOURLY_TOTALS}, {_NATIONAL_BALANCE},
annual AS (
    SELECT *, {round_half_even_sql("total_kwh / 1e6", 4)} AS total_gwh,
           (SELECT gwh FROM balance WHERE year = years.year AND metric = 'Export') AS export_gwh,
           (SELECT gwh FROM balance WHERE year = years.year AND metric = 'Import') AS import_gwh,
           (SELECT gwh FROM balance WHERE year = years.year AND metric = 'Net consumption') AS net_consumption_gwh,
           (SELECT gwh FROM balance WHERE year = years.year AND metric = 'Hydro production') AS hydro_gwh,
           (SELECT gwh FROM balance WHERE year = years.year AND metric = 'Wind production') AS wind_gwh
    FROM (
        SELECT year(ts)::INT AS year, sum(total_kwh) AS total_kwh, count(*) AS hourly_readings FROM hourly GROUP BY ALL
    ) AS years
)
"""

FORECAST = r"""
listed AS (
    SELECT payload_id, area, unnest(items) AS entry, generate_subscripts(items, 1)::INT AS position
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.properties.timeseries[*]') END AS items
        FROM weather_payloads
    )
),
entries AS (
    SELECT *, json_extract(entry, '$.data.instant.details') AS details, json_extract_string(entry, '$.time') AS written,
           CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                THEN try_strptime(written, '%Y-%m-%dT%H:%M:%SZ') END AS time_utc,
           [CASE WHEN json_type(details, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN try_cast(json_extract_string(details, name) AS DOUBLE) END
            FOR name IN ['air_temperature', 'wind_speed', 'relative_humidity', 'cloud_area_fraction']] AS measures
    FROM listed
),
forecast AS (
    SELECT payload_id, position, area, time_utc, measures[1] AS air_temp_c, measures[2] AS wind_speed_ms,
           measures[3] AS relative_humidity_pct, measures[4] AS cloud_cover_pct
    FROM entries
    QUALIFY bool_and(time_utc IS NOT NULL AND json_type(details) IS NOT DISTINCT FROM 'OBJECT')
            OVER (PARTITION BY payload_id)
)
"""

HOURLY_CONSUMPTION = f"WITH {METER_LINES}, {_HOURLY_TOTALS} SELECT * FROM hourly"

HOURLY_SERIES_IN_RANGE = f"""
WITH {METER_LINES}, {_HOURLY_TOTALS} SELECT ts, total_kwh FROM hourly WHERE ts::DATE BETWEEN '2021-02-10' AND '2022-11-20'
"""

WEATHER_FORECAST_INGEST = f"WITH {FORECAST} SELECT * FROM forecast"

NATIONAL_BALANCE_INGEST = f"WITH {_NATIONAL_BALANCE} SELECT * FROM balance"

ANNUAL_INTEGRATION = f"WITH {_ANNUAL_TOTALS} SELECT * FROM annual"

DASHBOARD_REFRESH = f"""
WITH {REPORT}
SELECT count(*) AS nodes, count(*) FILTER (status = 'OK') AS clean_nodes,
       count(*) FILTER (status = 'ANOMALY') AS anomaly_nodes,
       round_even(100 * anomaly_nodes / nullif(nodes, 0), 0)::INT AS anomaly_pct,
       (SELECT {round_half_even_sql("coalesce(sum(kwh), 0) / 1e6", 2)} FROM reading_lines) AS total_gwh,
       (SELECT min(ts)::DATE FROM reading_lines) AS first_date, (SELECT max(ts)::DATE FROM reading_lines) AS last_date
FROM report
"""

OUTPUT_NULL_PROFILE = f"""
WITH {_ANNUAL_TOTALS},
counts AS (
    UNPIVOT (
        SELECT 'annual' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM annual
        UNION ALL BY NAME SELECT 'hourly' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM hourly
    ) ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE filled
)
SELECT dataset, column_name, row_count, row_count - filled AS missing,
       {round_half_even_sql("100 * missing / nullif(row_count, 0)", 1)} AS missing_pct
FROM counts
"""

MONTHLY_CONSUMPTION = f"""
WITH {METER_LINES}
SELECT strftime(ts, '%Y-%m') AS year_month, coalesce(sum(kwh), 0) AS total_kwh, count(DISTINCT ts) AS readings
FROM reading_lines GROUP BY ALL
"""

MONTHLY_TOTALS_IN_RANGE = f"""
WITH {METER_LINES},
chosen AS (
    SELECT date_trunc('month', ts) AS month, kwh FROM reading_lines WHERE ts::DATE BETWEEN '2021-02-10' AND '2022-11-20'
)
SELECT strftime(month, '%Y-%m') AS year_month, coalesce(sum(kwh), 0) AS total_kwh, total_kwh / 1000 AS total_mwh
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM chosen)
LEFT JOIN chosen USING (month) GROUP BY month
"""

CALENDAR_COMPLETENESS = f"""
WITH {METER_LINES}, {_HOURLY_TOTALS},
counts AS (
    SELECT count(*) AS expected_days, count(*) FILTER (point NOT IN (SELECT ts FROM hourly)) AS missing_days,
           (SELECT count(*) FROM hourly) AS actual_rows
    FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 24 HOUR)) AS point FROM hourly)
)
SELECT *, {round_half_even_sql("100 * actual_rows / nullif(expected_days, 0)", 1)} AS rows_pct,
       {round_half_even_sql("100 * (expected_days - missing_days) / nullif(expected_days, 0)", 1)} AS covered_pct
FROM counts
"""

GRID_PEAK_SUMMARY = f"""
WITH {METER_LINES}, {_HOURLY_TOTALS}
SELECT count(*) AS hourly_rows, (SELECT count(DISTINCT node) FROM reading_lines) AS nodes,
       min(ts)::DATE AS first_date, max(ts)::DATE AS last_date,
       first(ts ORDER BY round(total_kwh, 3) DESC, ts) AS peak_ts,
       first(total_kwh ORDER BY round(total_kwh, 3) DESC, ts) AS peak_kwh, avg(total_kwh) AS mean_kwh
FROM hourly
"""

NATIONAL_SHARE = f"""
WITH {_ANNUAL_TOTALS}
SELECT year, total_gwh AS node_gwh, net_consumption_gwh AS national_gwh,
       {round_half_even_sql("100 * node_gwh / nullif(national_gwh, 0)", 4)} AS share_pct
FROM annual
"""
