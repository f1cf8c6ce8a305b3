"""DuckDB SQL for the anomaly report and the queries derived from it."""

from meterloom.jobs.shared_sql import (
    METER_LINES,
    round_half_even_sql,
    hourly_grid_cte,
    zero_runs_cte,
    scored,
)

_REPORT_ON_SERIES = f"""
{scored("series")}, {hourly_grid_cte("series")}, {zero_runs_cte("series", "line_no")},
checked AS (
    SELECT node, count(*) AS records,
           (SELECT count(*) FROM grid WHERE grid.node = scored.node AND is_missing) AS missing_hours,
           count(*) FILTER (kwh < 0) AS negatives, count(*) FILTER (is_spike) AS spikes,
           {round_half_even_sql("max(kwh) FILTER (is_spike)", 3)} AS max_spike_kwh,
           (list(strftime(ts, '%Y-%m-%d %H:%M') ORDER BY line_no) FILTER (is_spike))[1:5] AS spike_times,
           (SELECT count(*) FROM runs WHERE runs.node = scored.node) AS zero_runs
    FROM scored WHERE node NOT IN (SELECT file_node FROM lines WHERE len(fields) > 3) GROUP BY node
),
report AS MATERIALIZED (
    SELECT node,
           CASE WHEN records IS NULL THEN 'ERROR'
                WHEN missing_hours + negatives + spikes + zero_runs > 0 THEN 'ANOMALY' ELSE 'OK' END AS status,
           checked.* EXCLUDE (node),
           coalesce(sign(missing_hours) + sign(negatives) + sign(spikes) + sign(zero_runs), 0) AS kinds
    FROM (
        SELECT left(file_name, length(file_name) - 4) AS node
        FROM (SELECT file_name FROM file_lines UNION SELECT file_name FROM landed_files)
        WHERE ends_with(file_name, '.txt')
    )
    LEFT JOIN checked USING (node)
)
"""

REPORT = f"""
{METER_LINES}, series AS (SELECT file_node AS node, line_no, ts, kwh FROM reading_lines), {_REPORT_ON_SERIES}
"""

_FINDINGS = """
finding_types (place, finding_type) AS (
    VALUES (1, 'missing_timestamps'), (2, 'negative_values'), (3, 'spikes'), (4, 'extended_zero_consumption')
),
findings AS (
    SELECT node, place, finding_type, [missing_hours, negatives, spikes, zero_runs][place] AS amount,
           CASE WHEN finding_type = 'spikes' THEN max_spike_kwh END AS max_kwh
    FROM report JOIN finding_types ON [missing_hours, negatives, spikes, zero_runs][place] > 0
)
"""

_WITH_ERRORS = """
wide AS (SELECT file_node AS node, min(line_no) AS line_no FROM lines WHERE len(fields) > 3 GROUP BY file_node)
SELECT report.* EXCLUDE (kinds),
       CASE WHEN status = 'ERROR'
            THEN coalesce('line ' || line_no || ' has too many fields', 'no line with a readable time') END AS error
FROM report LEFT JOIN wide USING (node)
"""

ANOMALY_SCAN = f"WITH {REPORT}, {_WITH_ERRORS}"

SINGLE_FORMAT_SCAN = f"""
WITH {METER_LINES},
series AS (
    SELECT file_node AS node, line_no, ts, kwh FROM reading_lines
    QUALIFY length(time_text) = first_value(length(time_text)) OVER (PARTITION BY file_node ORDER BY line_no)
),
{_REPORT_ON_SERIES}, {_WITH_ERRORS}
"""

INCREMENTAL_ANOMALY_SCAN = f"""
WITH {REPORT},
scanned AS (SELECT landed_at::DATE AS day, status, kinds FROM report JOIN landed_files ON file_name = node || '.txt')
SELECT run_date, count(*) FILTER (day = run_date) AS files_scanned,
       (sum(kinds) FILTER (day = run_date))::BIGINT AS new_findings,
       count(*) FILTER (status = 'OK') AS ok_nodes, count(*) FILTER (status = 'ANOMALY') AS anomaly_nodes,
       count(*) FILTER (status = 'ERROR') AS error_nodes
FROM (SELECT DISTINCT day AS run_date FROM scanned) JOIN scanned ON day <= run_date
GROUP BY run_date
"""

QUALITY_REPORT = f"""
WITH {REPORT}
SELECT node, row_number() OVER (ORDER BY node) AS position, records, coalesce(missing_hours, 0) AS missing_hours,
       coalesce(spikes, 0) AS spikes, coalesce(zero_runs, 0) AS zero_runs,
       CASE WHEN missing_hours > 100 THEN 'red' WHEN missing_hours > 20 THEN 'orange' ELSE 'green' END AS missing_class,
       CASE WHEN spikes > 5 THEN 'red' WHEN spikes > 0 THEN 'orange' ELSE 'green' END AS spike_class,
       CASE WHEN zero_runs > 0 THEN 'orange' ELSE 'green' END AS zero_class
FROM report
"""

REPORT_FINDINGS = f"""
WITH {REPORT}, {_FINDINGS}
SELECT node, (count(place) OVER (PARTITION BY node ORDER BY place))::INT AS position, status, finding_type, amount,
       max_kwh
FROM report LEFT JOIN findings USING (node)
"""

SCAN_SUMMARY = f"""
WITH {REPORT}
SELECT count(*) FILTER (status = 'OK') AS ok_nodes, count(*) FILTER (status = 'ANOMALY') AS anomaly_nodes,
       count(*) FILTER (status = 'ERROR') AS error_nodes,
       100 * anomaly_nodes / nullif(ok_nodes + anomaly_nodes, 0) AS anomaly_pct,
       coalesce(sum(kinds), 0)::BIGINT AS findings,
       min(nullif(missing_hours, 0)) AS min_missing_hours, max(nullif(missing_hours, 0)) AS max_missing_hours,
       max(max_spike_kwh) AS worst_spike_kwh,
       first(node ORDER BY max_spike_kwh DESC, node) FILTER (spikes > 0) AS worst_spike_node
FROM report
"""

ANOMALY_TYPE_COUNTS = f"""
WITH {REPORT}, {_FINDINGS}
SELECT finding_type, count(node) AS nodes FROM finding_types LEFT JOIN findings USING (finding_type) GROUP BY ALL
"""

ANOMALY_TYPE_HISTOGRAM = f"""
WITH {REPORT}
SELECT type_count, count(node) AS nodes
FROM (VALUES (0), (1), (2), (3)) AS bins (type_count) LEFT JOIN report ON least(kinds, 3) = type_count
GROUP BY type_count
"""

NODE_STATUS_SPLIT = f"""
WITH {REPORT}
SELECT status, count(node) AS nodes, 100 * nodes / nullif(sum(nodes) OVER (), 0) AS share_pct
FROM (VALUES ('OK'), ('ANOMALY')) AS statuses (status) LEFT JOIN report USING (status)
GROUP BY status
"""

MISSING_HOURS_RANKING = f"""
WITH {REPORT}
SELECT node, row_number() OVER (ORDER BY missing_hours DESC, node) AS position, missing_hours,
       round_even(missing_hours / 24, 0)::BIGINT AS missing_days
FROM report WHERE missing_hours > 0
"""

TOP_SPIKE_NODE_SERIES = f"""
WITH {REPORT},
worst AS (
    SELECT node, (row_number() OVER (ORDER BY max_spike_kwh DESC, node || '.txt'))::INT AS node_rank
    FROM report WHERE spikes > 0 QUALIFY node_rank <= 3
)
SELECT node, line_no, node_rank, ts, kwh, node_mean - 3 * node_std AS lower_kwh, node_mean + 3 * node_std AS upper_kwh,
       is_spike
FROM scored JOIN worst USING (node)
"""

NODE_DRILLDOWN = f"""
WITH {REPORT}
SELECT line_no, row_number() OVER (ORDER BY ts, line_no) AS position, ts, kwh, is_spike, status
FROM scored JOIN report USING (node) WHERE node = 'G1V22N1'
"""
