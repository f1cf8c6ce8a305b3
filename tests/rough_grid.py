"""Generate a small random grid dataset, far dirtier than real data. All of it, including malformed text, is synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

# The feed spans two month boundaries and the spring DST gap; the autumn node covers the autumn DST overlap.
FEED_START = datetime(2024, 3, 12)
FEED_HOURS = 34 * 24
AUTUMN_START = datetime(2023, 10, 27)
ARCHIVE_START = datetime(2020, 12, 25)

HOT_NODE = "G1V22N1"
NODES = [
    HOT_NODE,
    "a",
    "a ",
    "A",
    "a-1",
    "Ærø",
    "Ａ",
    "\U0001f50c",
    "x.txt",
    "",
    *(f"n{i}" for i in range(8)),
]
JUNCTIONS = [f"j{i}" for i in range(14)]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 0.0]
ERROR_PAGE = [
    "",
    "  <!DOCTYPE html>",
    "<html><body>Not found; try; again; later</body></html>",
]

_BAD_TIMES = [
    "",
    "31.02.2021",
    "01.01.2021 24:00",
    "1.1.2021 01:00",
    "2021-01-01 01:00",
    "٠١.٠١.٢٠٢١",
    "Time",
]
_BAD_ENERGIES = [
    "",
    "1.5",
    "1,",
    ",5",
    "+2",
    "1e3",
    "NaN",
    "\t3",
    "1 234,25",
    "-0,0",
    "- 4",
]


def _maybe_edge_case(rng: Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: Random, rows: list, fraction: float = 0.04) -> list:
    return rows + rng.choices(rows, k=round(fraction * len(rows)))


def _generate_series(
    rng: Random, node: str, start: datetime, hours: int
) -> list[tuple[datetime, float]]:
    """Generate an hourly series with gaps, zero runs, spikes, flipped signs and timestamps not aligned to the hour."""
    phase = _maybe_edge_case(
        rng, 0.25, [timedelta(minutes=30), timedelta(seconds=7)], timedelta()
    )
    base_load = rng.uniform(1, 40)
    points = []
    hour = 0
    while hour < hours:
        mode = rng.choices(["load", "gap", "zero", "flat"], [10, 2, 4, 1])[0]
        for hour in range(
            hour, min(hours, hour + rng.choice([1, 2, 5, 6, 7, 8, 24, 25, 60]))
        ):
            ts = start + timedelta(hours=hour) + phase
            extra_count = (
                rng.randrange(12) if node == HOT_NODE else int(rng.random() < 0.03)
            )
            for offset in [0, *rng.sample(range(1, 3600), extra_count)] * (
                mode != "gap"
            ):
                load = base_load * (1.3 + math.sin(ts.hour / 4)) * rng.uniform(0.8, 1.2)
                kwh = {
                    "load": load
                    * _maybe_edge_case(rng, 0.015, [-1, -30, 6, 15, 80], 1),
                    "zero": 0,
                    "flat": 0.1,
                }[mode]
                points.append((ts + timedelta(seconds=offset), round(float(kwh), 3)))
        hour += 1
    return points


def _generate_readings(rng: Random) -> list[tuple]:
    outage_days = {date(2024, 3, 20), date(2024, 3, 31), date(2024, 4, 1)}
    points = [
        ("autumn", ts, kwh)
        for ts, kwh in _generate_series(rng, "autumn", AUTUMN_START, 140)
    ]
    points += [
        ("reset", ts, kwh)
        for ts, kwh in _generate_series(rng, HOT_NODE, datetime(1969, 12, 31), 50)
    ]
    for node in NODES:
        start_hour = rng.choice([0, 0, 5, 100, 600])
        hours = FEED_HOURS - start_hour - rng.choice([0, 30])
        for ts, kwh in _generate_series(
            rng, node, FEED_START + timedelta(hours=start_hour), hours
        ):
            is_outage = (
                node.startswith("n")
                and ts.date() in outage_days
                and not 4 < ts.hour < 20
            )
            points.append((node, ts, 0.0 if is_outage else kwh))
    points += [
        ("lone", FEED_START, 5.0),
        ("blank", FEED_START, None),
        ("n0", AUTUMN_START, 1.0),
    ]
    points += [
        ("steady", FEED_START + timedelta(hours=hour), 0.1) for hour in range(600)
    ]
    points += [("dead", FEED_START + timedelta(days=day), 0.0) for day in range(25)]
    points += [("stuck", FEED_START, rng.choice([0.0] * 9 + [2.0])) for _ in range(120)]
    points += [
        ("fine", FEED_START + timedelta(hours=hour, microseconds=hour % 2), 0.0)
        for hour in range(9)
    ]

    rows = []
    ids = iter(rng.sample(range(-(2**61), 2**61), 3 * len(points)))
    for node, ts, kwh in points:
        for version in range(rng.choices([1, 2, 3], [94, 5, 1])[0]):
            delay = timedelta(
                hours=_maybe_edge_case(
                    rng, 0.1 + version / 3, [-2, 0, 6, 7, 48, 49, 200], 0.1
                )
            )
            value = _maybe_edge_case(
                rng, 0.01 + version / 3, [*EDGE_CASE_NUMBERS, 3.0], kwh
            )
            reading_key = _maybe_edge_case(
                rng, 0.003, [(None, ts), (node, None)], (node, ts)
            )
            rows.append((next(ids), *reading_key, value, ts + delay))
    return sorted(_with_duplicates(rng, rows), key=lambda row: row[-1])


def _generate_meter_file(rng: Random, node: str) -> list[str]:
    lines = [
        rng.choice(
            ["Node;Time;kWh", "\ufeffnode;time;energy", f"{node};01.01.2021 00:00;1"]
        )
    ]
    for ts, kwh in _generate_series(
        rng, node, ARCHIVE_START + timedelta(days=rng.choice([0, 44, 150, 690])), 260
    ):
        formats = ["%d.%m.%Y %H:%M:%S"] + ["%d.%m.%Y %H:%M"] * (not ts.second) * 9
        time = ts.strftime(
            rng.choice(formats + ["%d.%m.%Y"] * (ts.time() == datetime.min.time()) * 20)
        )
        fields = [
            _maybe_edge_case(
                rng, 0.02, ["", node.swapcase(), f" {node} ", "n1", "ærø"], node
            ),
            _maybe_edge_case(rng, 0.02, [*_BAD_TIMES, f" {time} ", f"{time}\t"], time),
            _maybe_edge_case(rng, 0.02, _BAD_ENERGIES, f"{kwh:.3f}".replace(".", ",")),
        ]
        lines += _maybe_edge_case(
            rng, 0.03, [[""], ["  "], [node], [";".join(fields[:2])], lines[-3:]], []
        )
        lines.append(";".join(fields))
    split_index = rng.randrange(1, len(lines))
    return lines[:1] + lines[split_index:] + lines[1:split_index]


def _generate_topology_file(rng: Random, separator: str, num_columns: int) -> list[str]:
    cells = [
        "0",
        "1",
        "1",
        "2.5E-04",
        "-.5",
        "+3.",
        " 7 ",
        "",
        "1,5",
        "j1",
        "NaN",
        "01",
    ]
    rows = (
        separator.join(
            rng.choices(
                cells,
                k=_maybe_edge_case(rng, 0.3, [1, 5, num_columns + 1], num_columns),
            )
        )
        for _ in range(25)
    )
    return [
        " ",
        separator.join(f"COLUMN_{index}" for index in range(num_columns)),
        *rows,
    ]


def _generate_archive(rng: Random) -> dict[str, list[tuple]]:
    files = {f"{node}.txt": _generate_meter_file(rng, node) for node in NODES}
    files["n7.txt"].append("n7;01.01.2021 00:00;1;")
    files |= {
        "clean.txt": [
            "header",
            *(f"clean;01.03.2021 {hour:02}:00;2,345" for hour in range(24)),
        ],
        "wide_header.txt": ["a;b;c;d", "w;01.03.2021;1"],
        "no_values.txt": ["header", "v;01.09.2021 05:00;", "v;01.09.2021 09:00"],
        "header_only.txt": ["Node;Time;kWh"],
        "page.txt": ERROR_PAGE,
        "empty.txt": [],
        "n1.txt.bak": files["n1.txt"],
        "upper.TXT": files["n2.txt"],
        "G1_bus.csv": _generate_topology_file(rng, ";", 13),
        "G1_branch.csv": _generate_topology_file(rng, ";", 21),
        "G2_branch.csv": _generate_topology_file(rng, ";", 20),
        "G3_branch.csv": ERROR_PAGE,
        "G1_node.csv": _generate_topology_file(rng, ",", 4),
        "blank.csv": ["", " "],
        "empty.csv": [],
    }
    sizes = {
        name: sum(len(line.encode()) + 1 for line in lines)
        for name, lines in files.items()
        if name != "n3.txt"
    }
    return {
        "file_lines": [
            (name, index + 1 + index // 50, line)
            for name, lines in files.items()
            for index, line in enumerate(lines)
        ],
        "landed_files": [
            (
                name,
                _maybe_edge_case(rng, 0.2, [None, size + 9], size),
                datetime(2023, 9, rng.choice([1, 2, 5]), 23, 59),
            )
            for name, size in sizes.items()
        ],
    }


def _generate_grid_model(rng: Random) -> dict[str, list[dict]]:
    names = [*JUNCTIONS, *NODES[:4], *NODES[5:], "steady", "autumn", "spare"]
    buses = [
        {
            "bus_i": name,
            "bus_type": (
                3
                if name in ("j0", "j7", "j12")
                else _maybe_edge_case(rng, 0.1, [None, 4], 1)
            ),
            "bus_area": (
                2**40
                if name.startswith("n")
                else _maybe_edge_case(rng, 0.3, [None, 2], 1)
            ),
            "vmin": _maybe_edge_case(rng, 0.2, EDGE_CASE_NUMBERS, 0.95),
            "vmax": _maybe_edge_case(rng, 0.2, EDGE_CASE_NUMBERS, 1.05),
        }
        for name in names
    ]
    edges = [
        (name, rng.choice(names[max(0, index - 3) : index]))
        for index, name in enumerate(names[:-1])
        if index
    ]
    edges += [tuple(rng.sample(names[:-1], 2)) for _ in range(3)] + rng.choices(
        edges, k=4
    )
    edges += [
        ("j1", "j1"),
        ("j2", None),
        (None, None),
        ("ghost", "j3"),
        ("f_bus", "j4"),
    ]
    branches = [
        {
            **dict(zip(("f_bus", "t_bus"), rng.sample(edge, 2))),
            "br_status": _maybe_edge_case(rng, 0.12, [None, 0, 0, 2], 1),
            "rate_a": _maybe_edge_case(
                rng, 0.2, [*EDGE_CASE_NUMBERS, -1.0], rng.choice([0.1, 0.25, 0.8])
            ),
            "tap": rng.choice([0, 1]),
        }
        for edge in edges
    ]
    return {"buses": buses, "branches": _with_duplicates(rng, branches, 0.1)}


def _random_feed_time(rng: Random) -> datetime:
    return FEED_START + timedelta(
        hours=rng.randrange(FEED_HOURS), seconds=rng.choice([0, 0, 1, 1800])
    )


def _generate_operations_tables(rng: Random) -> dict[str, list[tuple]]:
    flags = [True, True, False, None]
    names = [*NODES, HOT_NODE, "dead", "never", None]
    registry = [
        (
            node,
            rng.choice([None, date(2024, 1, 1), date(2024, 3, 20)]),
            rng.choice(flags),
            rng.choice(flags),
            _maybe_edge_case(
                rng, 0.4, [*EDGE_CASE_NUMBERS, -5.0], rng.choice([3.0, 90.0])
            ),
            rng.choice(["1.0", "1.0 ", "2.1", "unknown", None]),
        )
        for node in [*NODES[:-2], "autumn", "dead", "never"]
    ]
    tickets, states = [], []
    for ticket_id in range(150):
        start = _random_feed_time(rng)
        end = _maybe_edge_case(
            rng, 0.04, [None], start + timedelta(hours=rng.choice([-3, 0, 2, 9, 80]))
        )
        cause = rng.choice(["outage", "meter_fault", "communication", "no_fault", None])
        tickets.append(
            (
                ticket_id,
                rng.choice(names),
                _maybe_edge_case(rng, 0.05, [None], start),
                end,
                cause,
                "made up",
            )
        )
    for event_id in rng.sample(range(10_000), 900):
        bus, time = _maybe_edge_case(
            rng,
            0.1 * bool(states),
            [row[1:3] for row in states[-1:]],
            (rng.choice(names), None),
        )
        time = time or _random_feed_time(rng)
        voltage = _maybe_edge_case(
            rng, 0.3, [*EDGE_CASE_NUMBERS, 0.9, 0.95, 1.05, 1.1], 1.0
        )
        received_at = time + timedelta(hours=_maybe_edge_case(rng, 0.1, [48, 49], 0))
        states.append(
            (
                event_id,
                bus,
                _maybe_edge_case(rng, 0.02, [None], time),
                voltage,
                rng.choice(flags),
                received_at,
            )
        )
    return {
        "node_registry": registry,
        "fault_tickets": _with_duplicates(rng, tickets),
        "grid_states": _with_duplicates(rng, states),
    }


def _generate_forecast(rng: Random) -> str | None:
    keys = [
        "air_temperature",
        "wind_speed",
        "relative_humidity",
        "cloud_area_fraction",
        "Wind_Speed",
    ]
    entries = []
    for hours in rng.sample([0, 1, 2, 2, 3.5, 9, 15, 21.25], 7):
        sampled_keys = rng.sample(keys, 4)
        details = {
            key: _maybe_edge_case(
                rng, 0.2, [None, "1.5", True, [1], 7], rng.uniform(0, 9)
            )
            for key in sampled_keys
        }
        time = (
            f"{datetime(2024, 3, 30, 20) + timedelta(hours=hours):%Y-%m-%dT%H:%M:%SZ}"
        )
        entries.append(
            {"data": {"instant": {"details": details}, "extra": 1}, "time": time}
        )
    bad_entries = [
        None,
        3,
        {"time": time},
        {**entries[0], "time": "2024-02-30T00:00:00Z"},
        {**entries[0], "time": 5},
    ]
    bad_entries += [
        {"time": time, "data": {"instant": {"details": details}}}
        for details in (None, [], "", "text")
    ]
    entries += _maybe_edge_case(rng, 0.35, [[entry] for entry in bad_entries], [])
    body = json.dumps(
        {
            "properties": {
                "timeseries": _maybe_edge_case(rng, 0.1, [[], {}, entries[0]], entries)
            }
        },
        indent=1,
    )
    return _maybe_edge_case(
        rng,
        0.25,
        [None, "", "<html>", body[:-1], body + "x", f"[{body}]", '{"error": 1}'],
        body,
    )


def _generate_national_balance(rng: Random) -> str:
    metrics = [
        "Hydro production",
        "Wind production",
        "Import",
        "Export",
        "Net consumption",
        "import",
        "Total",
    ]
    headers = [f"{metric} {year}" for metric in metrics for year in (2019, 2020, 2021)]
    headers += [
        "",
        "Unnamed: 0",
        "UNNAMED 2020",
        "Footnote",
        "Import 20",
        " Import 2020 ",
        "Net consumption 2022",
    ]
    rng.shuffle(headers)
    edge_case_cells = ["..", "", "1e3", " -4.5", "0"]
    lines = [
        [
            _maybe_edge_case(rng, 0.2, edge_case_cells, str(rng.randrange(9)))
            for _ in headers
        ]
        for _ in range(2)
    ]
    return "\n".join(",".join(line) for line in [headers, lines[0], lines[1][:9], []])


def _generate_external_tables(rng: Random) -> dict[str, list[tuple]]:
    times = [
        start + timedelta(hours=hour)
        for start in (AUTUMN_START, FEED_START)
        for hour in range(FEED_HOURS)
    ]
    weather = [
        (
            area,
            time,
            *(
                _maybe_edge_case(
                    rng, 0.05, EDGE_CASE_NUMBERS, round(rng.uniform(-9, 9), 1)
                )
                for _ in range(4)
            ),
        )
        for area in (1, 2**40, 99)
        for time in times
        if rng.random() < 0.95
    ]
    bodies = [
        _generate_national_balance(rng),
        _generate_national_balance(rng),
        _generate_national_balance(rng),
        None,
        " \n",
        "\t<html>",
    ]
    return {
        "weather_history": _with_duplicates(rng, weather),
        "weather_payloads": [
            (n, n % 9, FEED_START + timedelta(days=n % 4), _generate_forecast(rng))
            for n in range(70)
        ],
        "national_payloads": [
            (n, FEED_START + timedelta(days=(n + 1) // 2), body)
            for n, body in enumerate(bodies)
        ],
    }


def generate_dirty_grid_data(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "readings": _generate_readings(rng),
        **_generate_archive(rng),
        **_generate_grid_model(rng),
        **_generate_operations_tables(rng),
        **_generate_external_tables(rng),
    }
