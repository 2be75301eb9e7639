"""Small edge-case versions of the standard tables, with nulls, duplicates, ties and skewed keys.

All data is synthetic, including the malformed addresses and corrupted lines.
"""

import itertools
import math
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq

from tallymesh.sources.tables import SCHEMAS, table_path
from tests.support import figures
from tests.support.rows import create_arrow_table, timestamp_at

HOSTS = [f"10.{net}.0.{host}" for net in (0, 1, 20) for host in (1, 2, 3, 10, 100, 255)]
HOSTS += ["0.0.0.0", "9.255.255.255", "192.168.7.7", "255.255.255.255"]
INVALID_ADDRESSES = [
    None,
    "",
    "::1",
    "gw.example",
    "10.0.0.256",
    "010.0.0.1",
    "10.0.0",
    "1.2.3.4.5",
]
INVALID_ADDRESSES += [
    "10.0.0.1:80",
    "１0.0.0.1",
    "99999999999999999999.0.0.1",
    "10.0.0.-1",
]
METRICS = ["rtt_ms", "RTT_MS", "rtt_ms ", "température", None]


def write_tables(directory: str, empty: bool = False) -> None:
    """Write every standard table as Parquet, with edge-case rows or with no rows if ``empty``."""
    for name in SCHEMAS:
        rows = [] if empty else _BUILDERS[name](Random(name))
        Random(0).shuffle(rows)
        pq.write_table(create_arrow_table(name, rows), table_path(directory, name))


def _flows(rng: Random) -> list[dict]:
    def random_time():
        return timestamp_at(
            days=rng.choice([0, 1, 2, 4, 6, 9, 10, 11]),
            hours=2,
            seconds=rng.randrange(4000),
        )

    addresses = [*HOSTS * 6, *INVALID_ADDRESSES, " 10.0.0.1", "10.0.0.1\n"]
    events = [(*rng.choices(addresses, k=2), random_time()) for _ in range(500)]
    hot_pair = [("10.0.0.1", "10.0.0.2", random_time()) for _ in range(400)]
    burst = [
        ("10.0.0.3", "10.1.0.3", timestamp_at(days=9, seconds=i // 3))
        for i in range(90)
    ]
    periodic = [
        ("172.16.0.1", "172.16.0.2", timestamp_at(minutes=30 * i)) for i in range(15)
    ]
    host_scan = [
        ("10.0.0.1", f"10.9.0.{i}", timestamp_at(days=6, hours=2, seconds=5 * i))
        for i in range(120)
    ]
    chain = [(f"8.0.0.{i}", f"8.0.0.{i + 1}", random_time()) for i in range(150)]
    similar_sources = [
        (f"7.0.0.{i}", f"7.1.0.{i // 2 + j}", random_time())
        for i in range(12)
        for j in range(8)
    ]
    replies = [
        (dst, src, start + timedelta(seconds=rng.choice([0, 3, 5, 5.000001])))
        for src, dst, start in hot_pair[:150]
    ]
    self_loop = [("6.6.6.6", "6.6.6.6", random_time())]
    flows = [
        {
            "flow_id": flow_id,
            "started_at": None if flow_id % 61 == 0 else start,
            "received_at": start
            + timedelta(seconds=rng.choice([0, 1, 1, 1, 9, 7200, 7201, -1])),
            "user_id": rng.choice([None, 1, 1, 1, 2, 3]),
            "src_ip": src,
            "dst_ip": dst,
            "dst_port": rng.choice([None, 22, 53, 443]),
            "protocol": rng.choice([None, "tcp", "TCP", "udp"]),
            "n_packets": rng.choice([None, 0, 7]),
            "n_bytes": rng.choice([None, 0, 10**11, rng.randrange(5000)]),
            "duration_ms": rng.choice([None, 0, 1000, 90_000, 10**8]),
            "hostile": rng.choice([None] * 40 + [0, 0, 1]),
        }
        for flow_id, (src, dst, start) in enumerate(
            events
            + hot_pair
            + burst
            + periodic
            + host_scan
            + chain
            + similar_sources
            + replies
            + self_loop
        )
    ]
    return flows + rng.sample(flows, 50) + [flows[501]] * 100


def _log_lines(rng: Random) -> list[tuple]:
    sizes = ["0", "007", "1500", "-", "-1", "1.5K", "9" * 15, "9" * 16, "５"]
    lines = [
        None,
        "",
        " ,\t",
        "\r",
        "10.0.0.1",
        "src dst bytes",
        *["10.0.0.1 10.0.0.2 10"] * 150,
    ]
    lines += ["10.0.0.1 10.0.0.2", "10.0.0.1 10.0.0.2 1 " + '"x" é ' * 4000]
    for _ in range(300):
        fields = [
            *rng.choices(HOSTS[:8] * 6 + INVALID_ADDRESSES[1:], k=2),
            rng.choice(sizes),
            "tcp",
        ]
        separator = rng.choice([" ", " ", "\t", ",", " , ", "\v", "\f", " ", "，"])
        lines.append(
            rng.choice(["", " ,"]) + separator.join(fields) + rng.choice(["", "\r"])
        )
    timestamps = [
        timestamp_at(days=d, hours=2, minutes=7 * i).isoformat()
        for d in (0, 6)
        for i in range(10)
    ]
    timestamps += [
        "2025-02-30T00:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T02:00:60",
        "2025-03-09",
    ]
    timestamps += ["2025-3-9T2:00:00", "2025-03-09T02:30:00Z", "0000-01-01T00:00:00"]
    lines += [
        f"{src} 10.0.0.2 1 {timestamp} tcp"
        for src in HOSTS[:4]
        for timestamp in timestamps
    ]
    file_names = ["a.log", "a.log", "A.log", "a.log ", "_b=[1]*/é.log", ""]
    return [
        (
            line_id,
            file_names[file_index],
            timestamp_at(days=file_index, hours=rng.randrange(3)),
            line,
        )
        for line_id, line in enumerate(lines)
        for file_index in [rng.randrange(len(file_names))]
    ]


def _subnets(rng: Random) -> list[tuple]:
    return [
        ("0.0.0.0/1", "lower half"),
        ("10.0.0.0/8", "inner"),
        ("10.0.0.0/15", "Inner"),
        ("10.1.0.0/16", None),
        ("10.1.0.0/30", "büro"),
        ("10.0.0.2/31", "pair"),
        ("10.0.0.3/32", "host"),
        ("255.255.255.255/32", "all"),
    ]


def _readings(rng: Random) -> list[tuple]:
    def random_value():
        edge_case = rng.choice([None, math.nan, math.inf, -math.inf, 1e9, -0.0, 0.0])
        return edge_case if rng.random() < 0.05 else round(rng.expovariate(0.1), 2)

    values = [(1, "rtt_ms", random_value()) for _ in range(2600)]
    values += [
        (rng.choice([2, 3, None]), rng.choice(METRICS), random_value())
        for _ in range(500)
    ]
    values += [(None, None, random_value()) for _ in range(100)]
    values += [(4, "clock_hz", rng.gauss(1e7, 1)) for _ in range(80)]
    values += [(5, "constant", 0.1)] * 90 + [(6, "constant", 0.1)] * 7
    values += [(7, "silent", None)] * 3 + [(8, "single", -3.5)]
    readings = []
    for reading_id, (probe_id, metric, val) in enumerate(values):
        day = rng.choice([0, 1, 2, 5, 6, 7, 8])
        minute = rng.randrange(0, 1440, 20)
        event_time = timestamp_at(
            days=day, minutes=minute, microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        received_at = event_time + timedelta(hours=rng.choice([0, 0, 0, 1, 30, -1]))
        measured_at = None if reading_id % 97 == 0 else event_time
        n_samples = rng.choice([None, -1, 0, 1, 5, 2**31 - 1])
        readings.append(
            (reading_id, probe_id, metric, measured_at, received_at, val, n_samples)
        )
    return readings + rng.sample(readings, 60) + [readings[5]] * 200


def _reading_fixes(rng: Random) -> list[tuple]:
    reading_ids = [*rng.choices(range(2550, 2700), k=150), *range(3370, 3390)]
    fixes = [
        (
            fix_id,
            reading_id,
            timestamp_at(hours=rng.randrange(3)),
            kind,
            rng.choice([None, math.nan, 1.5, -20.0]),
        )
        for fix_id, reading_id in enumerate(reading_ids)
        for kind in [rng.choice(["set", "set", "void"])]
    ]
    return fixes + fixes[:20]


def _reading_lines(rng: Random) -> list[tuple]:
    sites = [
        "north",
        "North",
        "north ",
        '"a,b"',
        '"say ""hi"""',
        "",
        '""',
        "é",
        "é",
        "#1",
    ]
    sites += ["x" * 400, "back\\slash", '"back\\"', "NULL"]
    timestamps = ["2025-03-09 02:30:00"] * 12 + [
        "",
        '"2025-03-04 00:00:00"',
        "2025-02-30 00:00:00",
    ]
    timestamps += [
        "2025-03-04",
        "2025-3-4 0:00:00",
        "2025-03-04 24:00:00",
        "2025-03-04T00:00:00",
    ]
    values = ["1.5", "-2", "+.5", "3.", "2.77e+01", '"4"', ""] * 3
    values += ["n/a", "NaN", "Infinity", "1e999", "3.10ms", " 1", "1d", "0x1p3", "１"]
    lines = [
        None,
        "",
        " ",
        ",,,",
        ",,",
        ",,,,",
        "site,metric,measured_at,val",
        "a,b,,1,extra",
    ]
    lines += ["," * 30_000, '"' + "," * 30_000 + '",long,,1']
    for _ in range(400):
        field_choices = (sites, ["rtt", "RTT", ""], timestamps, values)
        lines.append(",".join(map(rng.choice, field_choices)))
    return [
        (i, rng.choice(["a.csv", "a.csv", "b.csv"]), line)
        for i, line in enumerate(lines)
    ]


def _triangles() -> list[tuple]:
    crossed_books = figures.book(70) + [(-1, 0, apex) for apex in range(100, 125)]
    return figures.mesh_rows(
        figures.triangulated_grid(7, 6),
        figures.strip(90),
        figures.wheel(80),
        figures.wheel(7),
        figures.bipyramid(5),
        figures.tetrahedron(),
        figures.book(3),
        figures.book(4),
        crossed_books,
        [(0, 1, 2), (2, 1, 0), (1, 2, 3)],
        [(0, 1, 2)],
    )


def _mesh(rng: Random) -> list[tuple]:
    invalid_triangles = [
        (5001, 0, None, 1, 2),
        (5002, 0, 1, 1, 2),
        (5003, 99, None, None, None),
    ]
    return [
        (tri_id, rng.choice([figure_id] * 19 + [None]), *rng.sample(vertices, 3), paint)
        for tri_id, figure_id, *vertices in _triangles() + invalid_triangles
        for paint in [rng.choice([None, -1, 0, 0, 0, 1, 1, 2, 70])]
    ]


def _mesh_vertices(rng: Random) -> list[tuple]:
    ids = sorted({vertex for row in _triangles() for vertex in row[2:]})
    positions = [None, *range(-12, 12)]
    return [(i, *rng.choices(positions, k=2)) for i in [*ids, 777] if i % 41 != 7]


def _mesh_edits(rng: Random) -> list[tuple]:
    triangles, edits = _triangles(), []
    target_ids = [row[0] for row in rng.sample(triangles, 30)] + [
        5001,
        6000,
        6001,
        6002,
        6003,
    ]
    for edit_id in range(80):
        _, figure_id, a, b, c = rng.choice(triangles)
        vertices = rng.choice(
            [(a, b, c), (a, b, c + 1), (a, b, 9999), (a, a, b), (None, a, b)]
        )
        edited_at = timestamp_at(hours=rng.randrange(3))
        kind = rng.choice(["put", "put", "drop"])
        edits.append(
            (edit_id, rng.choice(target_ids), edited_at, kind, figure_id, *vertices)
        )
    return edits + edits[:10]


def _graph_edges(rng: Random) -> list[tuple]:
    edges = [rng.choices([None, *range(-20, 60)], k=2) for _ in range(330)]
    edges += [(17, neighbor) for neighbor in range(-20, 280)]
    edges += itertools.combinations([-(2**63), *range(300, 318), 2**63 - 1], 2)
    for vertices in figures.triangulated_grid(5, 5):
        edges += itertools.combinations([vertex + 1000 for vertex in vertices], 2)
    edges += [(dst, src) for src, dst in rng.sample(edges, 150)] + [(1, 2)] * 100
    return [
        (*edge, rng.choice([None, 0, 1, 2]), timestamp_at(hours=rng.uniform(0, 300)))
        for edge in edges
    ]


def _vertex_colors(rng: Random) -> list[tuple]:
    ids = [17, *rng.choices([*range(-20, 60), *range(300, 330)], k=260)]
    return [(vertex, rng.choice([None, 0, 1, 2, 3, 4])) for vertex in ids]


def _shapes(rng: Random) -> list[tuple]:
    def random_triangle(x: int, y: int, max_offset: int) -> list[int]:
        return [
            center + rng.randint(-max_offset, max_offset)
            for _ in range(3)
            for center in (x, y)
        ]

    triangles = [
        random_triangle(rng.randint(-80, 80), rng.randint(-20, 20), 6)
        for _ in range(150)
    ]
    triangles += [random_triangle(-64, 0, 3) for _ in range(80)] + [
        random_triangle(999_990, -999_990, 9) for _ in range(5)
    ]
    triangles += [
        random_triangle(0, 0, 300),
        (-900, -3, 900, 2, 900, 3),
        (5, -700, 6, 700, 7, 700),
    ]
    triangles += [
        (0, 0, 4, 4, 0, 4),
        (0, 0, 4, 4, 4, 0),
        (4, 4, 0, 0, 0, 4),
        (0, 0, 1, 1, 2, 2),
    ]
    triangles += [(None, 0, 1, 1, 0, 5), (3, 3, 3, 3, 3, 3)]
    ids = rng.sample(range(-100, 400), len(triangles))
    return [
        (i, *shape, rng.choice([None, 0, 1, 2])) for i, shape in zip(ids, triangles)
    ]


_BUILDERS = {
    "flows": _flows,
    "log_lines": _log_lines,
    "subnets": _subnets,
    "readings": _readings,
    "reading_fixes": _reading_fixes,
    "reading_lines": _reading_lines,
    "mesh": _mesh,
    "mesh_vertices": _mesh_vertices,
    "mesh_edits": _mesh_edits,
    "graph_edges": _graph_edges,
    "vertex_colors": _vertex_colors,
    "shapes": _shapes,
}
