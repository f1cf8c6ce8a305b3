"""DuckDB SQL for the results of the backfill jobs."""

from meterloom.jobs.integration_sql import FORECAST
from meterloom.jobs.shared_sql import FEED, METER_LINES

METER_HISTORY_BACKFILL = f"""
WITH {FEED}, {METER_LINES},
filed AS (SELECT file_node AS node, ts, sum(kwh) AS kwh, count(*) AS line_count FROM reading_lines GROUP BY ALL),
fed AS (FROM current JOIN (SELECT node, ts, count(*) AS row_count FROM feed GROUP BY ALL) USING (node, ts))
SELECT node, ts, if(row_count > 0, fed.kwh, filed.kwh) AS kwh, if(row_count > 0, 'feed', 'archive') AS source,
       coalesce(line_count, 0) AS archive_lines, coalesce(row_count, 0) AS feed_rows
FROM filed FULL JOIN fed USING (node, ts)
"""

WEATHER_BACKFILL = f"""
WITH {FORECAST},
offers AS (
    SELECT area, time_utc, 'observed' AS origin, if(isfinite(air_temp_c), air_temp_c, NULL) AS air_temp_c,
           if(isfinite(wind_speed_ms), wind_speed_ms, NULL) AS wind_speed_ms,
           if(isfinite(relative_humidity_pct), relative_humidity_pct, NULL) AS relative_humidity_pct,
           if(isfinite(cloud_cover_pct), cloud_cover_pct, NULL) AS cloud_cover_pct
    FROM weather_history
    UNION ALL BY NAME
    SELECT forecast.*, 'forecast' AS origin, fetched_at FROM forecast JOIN weather_payloads USING (payload_id)
),
chosen AS (
    SELECT * FROM offers
    WHERE time_utc = date_trunc('hour', time_utc)
      AND coalesce(air_temp_c, wind_speed_ms, relative_humidity_pct, cloud_cover_pct) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY area, time_utc ORDER BY origin DESC, fetched_at DESC, payload_id DESC, position DESC
    ) = 1
)
SELECT area, time_utc, coalesce(origin, 'missing') AS origin, payload_id,
       air_temp_c, wind_speed_ms, relative_humidity_pct, cloud_cover_pct
FROM (
    SELECT area, unnest(generate_series(min(time_utc), max(time_utc), INTERVAL 1 HOUR)) AS time_utc
    FROM chosen GROUP BY area
)
LEFT JOIN chosen USING (area, time_utc)
"""
