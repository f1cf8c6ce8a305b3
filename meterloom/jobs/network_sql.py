"""DuckDB SQL for the expected output of the grid model jobs."""

from meterloom.jobs.grid_sql import OBSERVED_WEATHER, OUTAGES
from meterloom.jobs.shared_sql import FEED, scored

_LINKS = """
links AS MATERIALIZED (
    SELECT DISTINCT unnest([f_bus, t_bus]) AS a, unnest([t_bus, f_bus]) AS b FROM branches
    WHERE br_status = 1 AND f_bus <> t_bus AND f_bus IN (SELECT bus_i FROM buses) AND t_bus IN (SELECT bus_i FROM buses)
)
"""

_PATHS = f"""
{_LINKS},
distances (bus, hops) USING KEY (bus) AS (
    SELECT bus_i, 0 FROM buses WHERE bus_type = 3
    UNION ALL
    SELECT DISTINCT b, hops + 1 FROM distances JOIN links ON a = bus
    WHERE b NOT IN (SELECT bus FROM recurring.distances)
),
upstream AS (
    SELECT far.bus, min(near.bus) AS upstream_bus
    FROM links JOIN distances AS near ON near.bus = a JOIN distances AS far ON far.bus = b AND far.hops = near.hops + 1
    GROUP BY ALL
),
paths AS (
    SELECT bus, 0 AS hops, NULL::VARCHAR AS upstream_bus, bus AS source_bus, [bus] AS path FROM distances WHERE hops = 0
    UNION ALL
    SELECT upstream.bus, hops + 1, paths.bus, source_bus, list_append(path, upstream.bus)
    FROM paths JOIN upstream ON upstream.upstream_bus = paths.bus
),
feeds AS (SELECT bus AS node, unnest(path) AS feeder FROM paths)
"""

TOPOLOGY_INTEGRITY = """
WITH ends AS (SELECT unnest(['f_bus', 't_bus']) AS side, unnest([f_bus, t_bus]) AS name FROM branches)
SELECT 'unknown_branch_end' AS kind, name, count(*) AS occurrences
FROM ends ANTI JOIN buses ON name = bus_i WHERE name IS NOT NULL GROUP BY name
UNION ALL SELECT 'null_branch_end', side, count(*) FROM ends WHERE name IS NULL GROUP BY side
UNION ALL SELECT 'bus_without_branch', bus_i, 1 FROM buses ANTI JOIN ends ON name = bus_i
UNION ALL SELECT 'node_without_bus', node, count(*)
FROM readings ANTI JOIN buses ON node = bus_i WHERE node IS NOT NULL GROUP BY node
"""

BUS_DEGREE = """
WITH ends AS (
    SELECT br_status, unnest([f_bus, t_bus]) AS bus_i, unnest([t_bus, f_bus]) AS other
    FROM (SELECT DISTINCT * FROM branches) WHERE f_bus <> t_bus
)
SELECT bus_i AS bus, count(*) FILTER (br_status = 1) AS degree, count(*) FILTER (br_status = 0) AS open_branches,
       count(DISTINCT other) FILTER (br_status = 1) AS neighbours
FROM buses LEFT JOIN ends USING (bus_i) GROUP BY bus_i
"""

GRID_ISLANDS = f"""
WITH RECURSIVE {_LINKS},
reach AS (SELECT bus_i AS bus, bus_i AS other FROM buses UNION SELECT bus, b FROM reach JOIN links ON a = other),
members AS (
    SELECT bus, min(other) AS island, count(*) AS island_buses, count(*) FILTER (bus_type = 3) AS sources,
           (sum((SELECT count(*) FROM links WHERE a = other)) // 2 - count(*) + 1)::BIGINT AS loops
    FROM reach JOIN buses ON bus_i = other GROUP BY bus
)
SELECT *, CASE WHEN sources = 0 THEN 'unsupplied' WHEN sources > 1 THEN 'multi_source'
               WHEN loops > 0 THEN 'meshed' ELSE 'radial' END AS status
FROM members
"""

SUPPLY_PATHS = f"""
WITH RECURSIVE {_PATHS}
SELECT bus_i AS bus, hops, upstream_bus, source_bus, path FROM buses LEFT JOIN paths ON bus = bus_i
"""

OUTAGE_FAULT_LOCATION = f"""
WITH RECURSIVE {_PATHS}, {OUTAGES},
located AS (
    SELECT *, (SELECT count(*) FROM paths WHERE list_contains(nodes_down, bus)) AS located_nodes FROM outages
),
shared AS (
    SELECT area, first_hour, feeder FROM located JOIN feeds ON list_contains(nodes_down, node)
    GROUP BY ALL HAVING count(*) = max(located_nodes)
),
faults AS (
    SELECT area, first_hour, arg_max(feeder, hops) AS fault_bus, max(hops) AS fault_hops
    FROM shared JOIN paths ON bus = feeder GROUP BY ALL
)
SELECT area, first_hour, last_hour, located_nodes, fault_bus, fault_hops,
       (SELECT nullif(count(*), 0) FROM feeds WHERE feeder = fault_bus) AS buses_behind
FROM located LEFT JOIN faults USING (area, first_hour)
"""

_BRANCH_LOADING = f"""
{_PATHS}, {FEED}, {scored("current")},
carried AS (
    SELECT feeder AS bus, node, date_trunc('hour', ts) AS hour, ts::DATE AS day, kwh
    FROM scored JOIN feeds USING (node) WHERE kwh IS NOT NULL AND NOT is_spike
),
loads AS (SELECT bus, day, hour, sum(kwh) AS kwh FROM carried GROUP BY ALL),
ratings AS (
    SELECT bus, upstream_bus, sum(rate_a) FILTER (isfinite(rate_a) AND rate_a > 0) AS rating_mva,
           CASE WHEN bool_or(tap = 1) THEN 'transformer' ELSE 'cable' END AS asset
    FROM (
        SELECT unnest([f_bus, t_bus]) AS bus, unnest([t_bus, f_bus]) AS upstream_bus, rate_a, tap
        FROM (SELECT DISTINCT * FROM branches) WHERE br_status = 1
    )
    GROUP BY ALL
)
"""

BRANCH_PEAK_LOADING = f"""
WITH RECURSIVE {_BRANCH_LOADING},
peaks AS (
    SELECT bus, hour AS peak_hour, kwh AS peak_kwh FROM loads
    QUALIFY row_number() OVER (PARTITION BY bus ORDER BY round(kwh, 3) DESC, hour) = 1
)
SELECT bus, upstream_bus, peak_hour, peak_kwh, rating_mva, 100 * peak_kwh / (1000 * rating_mva) AS loading_pct
FROM upstream LEFT JOIN peaks USING (bus) LEFT JOIN ratings USING (bus, upstream_bus)
"""

CABLE_UPGRADE_PLAN = f"""
WITH RECURSIVE {_BRANCH_LOADING}, {OBSERVED_WEATHER},
days AS (
    SELECT bus, peak, greatest(17 - air_temp_c, 0) AS heating, day - max(day) OVER (PARTITION BY bus) AS age,
           air_temp_c IS NOT NULL AND 10 * meters >= 9 * max(meters) OVER (PARTITION BY bus) AS usable
    FROM (SELECT bus, day, max(kwh) AS peak FROM loads GROUP BY ALL)
    JOIN (SELECT bus, day, count(DISTINCT node) AS meters FROM carried GROUP BY ALL) USING (bus, day)
    JOIN (SELECT bus_i AS bus, bus_area AS area FROM buses) USING (bus)
    LEFT JOIN (
        SELECT area, time_local::DATE AS day, avg(air_temp_c) AS air_temp_c
        FROM observed WHERE isfinite(air_temp_c) GROUP BY ALL
    ) USING (area, day)
),
moments AS (
    SELECT bus, count(*) AS fitted, avg(peak) AS mean_peak, avg(heating) AS mean_heating, avg(age) AS mean_age,
           var_pop(heating) + 1 AS hh, var_pop(age) + 90 * 90 AS aa, covar_pop(heating, age) AS ha,
           covar_pop(heating, peak) AS hp, covar_pop(age, peak) AS ap
    FROM days WHERE usable GROUP BY bus
),
projected AS (
    SELECT bus, upstream_bus, asset, rating_mva, peak_kwh, coalesce(fitted, 0) AS fitted_days,
           (hp - ha * ap / aa) / (hh - ha * ha / aa) AS kwh_per_degree,
           365 * (ap - ha * kwh_per_degree) / aa AS growth_kwh_per_year,
           greatest(
               peak_kwh, mean_peak + kwh_per_degree * (37 - mean_heating) + growth_kwh_per_year * (1 - mean_age / 365)
           ) AS design_peak_kwh,
           peak_kwh / (10 * rating_mva) AS loading_pct, design_peak_kwh / (10 * rating_mva) AS design_loading_pct
    FROM upstream JOIN ratings USING (bus, upstream_bus)
    LEFT JOIN (SELECT bus, max(peak) AS peak_kwh FROM days GROUP BY bus) USING (bus) LEFT JOIN moments USING (bus)
)
SELECT row_number() OVER (ORDER BY round(design_loading_pct, 6) DESC, round(peak_kwh, 6) DESC, bus) AS priority, *,
       CASE WHEN peak_kwh IS NULL THEN 'unmetered' WHEN rating_mva IS NULL THEN 'unrated'
            WHEN loading_pct >= 100 THEN 'upgrade_now' WHEN design_loading_pct >= 100 THEN 'plan_upgrade'
            WHEN design_loading_pct >= 80 THEN 'watch' ELSE 'none' END AS action
FROM projected
"""
