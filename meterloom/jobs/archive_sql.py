"""DuckDB reference queries for the archive jobs."""

from meterloom.jobs.shared_sql import METER_LINES, round_half_even_sql, hourly_grid_cte

METER_FILE_INGEST = (
    f"WITH {METER_LINES} SELECT file_node, line_no, node, ts, kwh FROM reading_lines"
)

REJECTED_LINES = f"""
WITH {METER_LINES}
SELECT file_name, line_no,
       CASE WHEN len(fields) > 3 THEN 'too_many_fields'
            WHEN coalesce(time_text, '') = '' THEN 'missing_time'
            WHEN ts IS NULL THEN 'bad_time' END AS reason,
       line
FROM lines WHERE line_no > 1 AND trim(line, ' ') <> '' AND reason IS NOT NULL
"""

LANDING_AUDIT = """
WITH arrived AS (
    SELECT file_name, count(*) AS lines, sum(strlen(line) + 1)::BIGINT AS bytes,
           arg_min(ltrim(line, ' '), line_no) FILTER (trim(line, ' ') <> '') AS opening
    FROM file_lines GROUP BY file_name
)
SELECT file_name, coalesce(lines, 0) AS line_count, coalesce(bytes, 0) AS actual_bytes, listed_bytes,
       CASE WHEN landed_at IS NULL THEN 'unlisted' WHEN lines IS NULL THEN 'empty'
            WHEN starts_with(opening, '<') THEN 'html' WHEN listed_bytes IS NULL THEN 'size_unknown'
            WHEN listed_bytes <> bytes THEN 'size_mismatch' ELSE 'ok' END AS status
FROM arrived FULL JOIN landed_files USING (file_name)
"""

NODE_FILE_PROFILE = f"""
WITH {METER_LINES}
SELECT file_node AS node, count(*) AS records, {round_half_even_sql("min(kwh)", 2)} AS min_kwh,
       {round_half_even_sql("max(kwh)", 2)} AS max_kwh, {round_half_even_sql("avg(kwh)", 2)} AS mean_kwh,
       min(ts)::DATE AS first_date, max(ts)::DATE AS last_date
FROM reading_lines GROUP BY file_node
"""

FILE_NODE_MISMATCH = f"""
WITH {METER_LINES},
named AS (
    SELECT file_node, coalesce(node, '') AS line_node, line_no, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
    FROM reading_lines
)
SELECT file_node, line_node,
       CASE WHEN line_node = '' THEN 'empty'
            WHEN translate(line_node, capitals, lower(capitals)) = translate(file_node, capitals, lower(capitals))
            THEN 'case_only' ELSE 'other_node' END AS kind,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM named WHERE file_node <> line_node GROUP BY ALL
"""

SINGLE_FORMAT_LOSS = f"""
WITH {METER_LINES},
formed AS (
    SELECT file_node AS node, ts,
           CASE length(time_text) WHEN 10 THEN 'date' WHEN 16 THEN 'minutes' ELSE 'seconds' END AS form,
           first_value(form) OVER (PARTITION BY file_node ORDER BY line_no) AS first_form
    FROM reading_lines
),
kept_lines AS (SELECT * FROM formed WHERE form = first_form),
{hourly_grid_cte("formed")}, {hourly_grid_cte("kept_lines", "kept_grid")}
SELECT node, first_form, count(*) AS records, count(*) FILTER (form = first_form) AS kept, records - kept AS lost,
       (SELECT count(*) FROM grid WHERE grid.node = formed.node AND is_missing) AS missing_hours,
       (SELECT count(*) FROM kept_grid WHERE kept_grid.node = formed.node AND is_missing) AS missing_hours_kept
FROM formed GROUP BY node, first_form
"""

_TOPOLOGY_LINES = """
topology_lines AS (
    SELECT *, first_value(line) OVER in_order AS header, row_number() OVER in_order AS place
    FROM file_lines WHERE ends_with(file_name, '.csv') AND trim(line, ' ') <> ''
    WINDOW in_order AS (PARTITION BY file_name ORDER BY line_no)
)
"""

TOPOLOGY_FILE_CHECK = f"""
WITH {_TOPOLOGY_LINES},
tables AS (
    SELECT file_name, separator, column_count,
           count(*) FILTER (place > 1 AND width <= column_count) AS row_count,
           count(*) FILTER (width > column_count) AS skipped_rows
    FROM (
        SELECT *, CASE WHEN contains(header, ';') THEN ';' ELSE ',' END AS separator,
               len(string_split(header, separator))::INT AS column_count, len(string_split(line, separator)) AS width
        FROM topology_lines WHERE NOT starts_with(ltrim(header, ' '), '<')
    )
    GROUP BY ALL
)
SELECT file_name,
       CASE WHEN separator IS NOT NULL THEN 'ok'
            WHEN file_name IN (SELECT file_name FROM topology_lines) THEN 'html' ELSE 'empty' END AS status,
       separator, column_count, row_count, skipped_rows
FROM (SELECT file_name FROM file_lines UNION SELECT file_name FROM landed_files)
LEFT JOIN tables USING (file_name)
WHERE ends_with(file_name, '.csv')
"""

TOPOLOGY_FILE_INGEST = rf"""
WITH {_TOPOLOGY_LINES},
cells AS (
    SELECT *, [nullif(trim(cell, ' '), '') FOR cell IN string_split(line, ';')] AS texts,
           [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN try_cast(cell AS DOUBLE) END FOR cell IN texts] AS numbers
    FROM topology_lines
    WHERE ends_with(file_name, '_branch.csv') AND place > 1 AND len(string_split(header, ';')) = 21
)
SELECT file_name, line_no, texts[1] AS f_bus, texts[2] AS t_bus, numbers[3] AS br_r, numbers[4] AS br_x,
       numbers[6] AS rate_a, CASE texts[11] WHEN '0' THEN 0 WHEN '1' THEN 1 END AS br_status
FROM cells WHERE len(texts) <= 21
"""
