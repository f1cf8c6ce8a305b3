"""Common table expressions (CTEs) shared by the SQL queries of several jobs.

The SQL computes each result in the most direct way, with windows over entire nodes and full hourly grids, and
shares no logic with the Spark plans. Each input table must be registered as a DuckDB view of the same name.
"""

# lines: every line of a meter file. reading_lines: the lines that parse as readings.
METER_LINES = r"""
split_lines AS (
    SELECT *, left(file_name, length(file_name) - 4) AS file_node, string_split(line, ';') AS fields,
           trim(fields[2], ' ') AS time_text, replace(fields[3], ' ', '') AS energy
    FROM file_lines WHERE ends_with(file_name, '.txt')
),
lines AS MATERIALIZED (
    SELECT *, nullif(trim(fields[1], ' '), '') AS node,
           CASE WHEN regexp_full_match(time_text, '\d\d\.\d\d\.\d{4}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                 AND substr(time_text, 7, 4) <> '0000'
                THEN try_strptime(time_text, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS ts,
           CASE WHEN regexp_full_match(energy, '-?\d+(,\d+)?') THEN replace(energy, ',', '.')::DOUBLE END AS kwh
    FROM split_lines
),
reading_lines AS MATERIALIZED (SELECT * FROM lines WHERE line_no > 1 AND len(fields) <= 3 AND ts IS NOT NULL)
"""

# feed: rows with a non-null node and timestamp. current: the latest feed row per node and timestamp.
FEED = """
feed AS MATERIALIZED (
    SELECT * REPLACE (CASE WHEN isfinite(kwh) THEN kwh END AS kwh)
    FROM readings WHERE node IS NOT NULL AND ts IS NOT NULL
),
current AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY node, ts ORDER BY received_at DESC, reading_id DESC) = 1
)
"""

NODE_AREAS = "node_areas AS (SELECT bus_i AS node, bus_area AS area FROM buses WHERE bus_area IS NOT NULL)"


def scored(series: str) -> str:
    """Build the ``scored`` CTE, which adds the node's mean and standard deviation, a z-score and a spike flag."""
    return f"""
scored AS (
    SELECT *, avg(kwh) OVER per_node AS node_mean,
           CASE WHEN min(kwh) OVER per_node < max(kwh) OVER per_node
                THEN stddev_samp(kwh) OVER per_node END AS node_std,
           (kwh - node_mean) / node_std AS z_score, coalesce(abs(z_score) > 3 + 1e-10, false) AS is_spike
    FROM {series} WINDOW per_node AS (PARTITION BY node)
)
"""


def hourly_grid_cte(series: str, name: str = "grid") -> str:
    """Build a CTE of every expected hourly timestamp per node, flagging those missing from the series."""
    return f"""
{name} AS (
    SELECT node, ts, present.ts IS NULL AS is_missing
    FROM (SELECT node, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM {series} GROUP BY node)
    LEFT JOIN (SELECT DISTINCT node, ts FROM {series}) AS present USING (node, ts)
)
"""


def zero_runs_cte(series: str, order_col: str) -> str:
    """Build the ``runs`` CTE, which finds runs of more than six consecutive zero readings per node."""
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY ts, {order_col}) AS place,
           count(*) OVER (PARTITION BY node) AS places
    FROM {series}
),
runs AS (
    SELECT node, arg_min({order_col}, place) AS first_{order_col}, min(ts) AS first_ts, max(ts) AS last_ts,
           list(ts ORDER BY place)[7] AS alert_ts, count(*) AS run_rows, max(place) = max(places) AS ongoing
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY node ORDER BY place) AS run FROM numbered WHERE kwh = 0
    )
    GROUP BY node, run HAVING count(*) > 6
)
"""


def round_half_even_sql(expr: str, scale: int) -> str:
    """Return SQL that rounds ``expr`` as a decimal number to ``scale`` places, using half-even rounding."""
    return f"(round_even(round(({expr}) * 1e{scale}, 7), 0) / 1e{scale})"
