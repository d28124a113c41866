"""Small synthetic input tables covering the edge cases allowed in real data.

Values are sampled from short lists, so keys collide and timestamps fall exactly on every boundary.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

VINS = [
    *(f"VIN{n:06d}" for n in (0, 1, 2500, 2501, 5000, 5001, 7500, 7501, 10000, 10001)),
    "VIN00250000AB12CD",
    "VIN003000AAAAAAAAAAA",
    "VIN006180XXXXXXXX",
    "vin006180xxxxxxxx",
    "VIN006180XXXXXXXX ",
    " VIN006180XXXXXXXX",
    "VIN006180XXXXXXXX\t",
    "VIN006180é",
    "VIN006180É",
    "VIN006180￠",
    "VIN006180\U0001f69a",
    "",
]
LOCATION_NAMES = [
    "Quay",
    "quay",
    "Quay ",
    "Café",
    "Café",
    'Yard, "Gate 4"',
    "",
    "x" * 100,
]
EDGE_CASE_FRAGMENTS = [
    "",
    "h3",
    "H3 ",
    "H1",
    "H3",
    "H10",
    "none",
    "007",
    "Hé/3=%*",
    "_H",
    "H1_Diagnostic",
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 55),
    datetime(2025, 3, 9, 1, 55),
    datetime(2025, 3, 9, 2, 55),
    *(datetime(2025, 3, day, 23, 50) for day in (9, 16, 23, 30)),
]
ONE_MICROSECOND = timedelta(microseconds=1)
TIME_OFFSETS = [
    timedelta(seconds=s) + t
    for s in (0, 1, 2, 300, 600)
    for t in (timedelta(), ONE_MICROSECOND)
]
DELAYS = [
    *TIME_OFFSETS,
    *(timedelta(minutes=m) for m in (-10, 65, 70)),
    timedelta(days=7),
]
HEADER = "ts,vin,speed,fuel_level,location_name,engine_temp"

# CSV export lines, most of them intentionally malformed.
EXPORT_LINES = [
    HEADER,
    None,
    "",
    " ",
    HEADER.upper(),
    "2025-03-09 02:30:00.000,VIN1,1,2,Quay,3",
    "2025-03-09 02:30:00.000,VIN1,1,2,Quay,3",
    "﻿2025-03-09 02:30:00.000,VIN1,1,2,Quay,3",
    '"2024-02-29 23:59:59.999","VIN,1","+1","-0","Yard, ""Gate 4""","0000000000000000000007"',
    '2025-02-25 16:38:12.744, VIN1 ,2147483647,-2147483648,"""",3',
    "2025-02-25 16:38:12.744,#\\,1,2,a b\x85\x00,3",
    "2025-02-25 16:38:12.744," + "\U0001f69a" * 20 + ",1,2," + "é" * 100 + ",3",
    '2025-02-25 16:38:12.744,VIN1,1,2,"' + '""' * 100 + '",3',
    '2025-02-25 16:38:12.744,VIN1,1,2,"' + 'a""' * 20_000 + '",3',
    *(
        f"2025-02-25 16:38:12.744,VIN1,1,2,{location},3"
        for location in ('a"b', '"a"b', '"a', '""', ' "a"')
    ),
    *(f"2025-02-25 16:38:12.744,{vin},1,2,Quay,3" for vin in ("", "V" * 21, "a,b")),
    *(
        f"2025-02-25 16:38:12.744,VIN1,1,2,Quay,{engine_temp}"
        for engine_temp in (
            "",
            "3,",
            " 3",
            "3 ",
            "3.0",
            "1e3",
            "+",
            "2147483648",
            "٣",
            "3 ",
        )
    ),
    *(
        f"{ts},VIN1,1,2,Quay,3"
        for ts in (
            "2025-02-29 00:00:00.000",
            "2025-02-25 24:00:00.000",
            "2025-02-25 23:59:60.000",
            "2025-02-25T16:38:12.744",
            "2025-02-25 16:38:12.74",
            "2025-02-25 16:38:12.744Z",
            "0000-01-01 00:00:00.000",
            "0001-01-01 00:00:00.000",
            "1582-10-10 00:00:00.000",
            "9999-12-31 23:59:59.999",
        )
    ),
]


def _fragment_for_vin(vin: str) -> str | None:
    bounds = ((f"VIN{k * 2500 + 1:06d}", f"VIN{k * 2500 + 2500:06d}") for k in range(4))
    return next(
        (f"H{k + 1}" for k, (low, high) in enumerate(bounds) if low <= vin <= high),
        None,
    )


class _RandomDataGenerator(Random):
    def time(self) -> datetime:
        return self.choice(TIMESTAMPS) + self.choice(TIME_OFFSETS)

    def vin(self) -> str:
        return "VIN006180XXXXXXXX" if self.random() < 0.3 else self.choice(VINS)

    def number(self) -> int:
        return self.choice([0, 5, 70, 90, 100, 120, 121, -40, INT_MAX, -INT_MAX - 1])

    def measures(self) -> tuple:
        return self.number(), self.number(), self.choice(LOCATION_NAMES), self.number()

    def holed(self, values: tuple, share: float = 0.08) -> tuple:
        return tuple(None if self.random() < share else value for value in values)


def _pieces(
    rng: _RandomDataGenerator, logs: list[tuple], measure_slice: slice
) -> list[tuple]:
    extra_logs = [(rng.time(), rng.vin(), *rng.measures()) for _ in range(40)]
    rows = []
    for ts, vin, *measures in logs + extra_logs:
        for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 2, 3])):
            use_correct_fragment = _fragment_for_vin(vin) and rng.random() < 0.9
            fragment = (
                _fragment_for_vin(vin)
                if use_correct_fragment
                else rng.choice(EDGE_CASE_FRAGMENTS)
            )
            values = rng.holed(
                tuple(measures) if rng.random() < 0.85 else rng.measures()
            )
            row = (fragment, ts, vin, *values[measure_slice], ts + rng.choice(DELAYS))
            rows += [row] * rng.choice([1, 1, 1, 1, 1, 2])
    return rows


def _generate_feed_rows(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    message_ids = iter(rng.sample(range(-500, 500), 1000))
    for batch_id in rng.sample(range(-100, 100), 150):
        received_at = rng.time()
        for _ in range(rng.randint(1, 3)):
            ts = (
                rng.time()
                if rng.random() < 0.2
                else rng.choice(TIMESTAMPS[:3]) - ONE_MICROSECOND
            )
            vin = "V" * 21 if rng.random() < 0.02 else rng.vin()
            speed, fuel, location, temp = rng.measures()
            location += "y" * (rng.random() < 0.1)
            reading = rng.holed((ts, vin, speed, fuel, location, temp), share=0.01)
            row = (next(message_ids), batch_id, received_at, *reading)
            rows += [row] * (2 if rng.random() < 0.05 else 1)
    return rows


def _generate_delete_requests(
    rng: _RandomDataGenerator, stored_rows: list[tuple]
) -> list[tuple]:
    rows = []
    for request_id in rng.sample(range(1000), 90):
        fragment, ts, vin, *_ = rng.choice(stored_rows[:120])
        request_type = rng.choice(["reading"] * 16 + ["vehicle", "Vehicle", "other"])
        group = rng.choice(["Operational", "Diagnostic", "operational"])
        rows.append(
            (
                request_id,
                request_type,
                *rng.holed((fragment, group, vin, ts)),
                rng.choice(TIMESTAMPS),
            )
        )
    return rows


def _generate_corrections(rng: _RandomDataGenerator) -> list[tuple]:
    chain = [VINS[1], *(f"link {n}" for n in range(11)), "VIN009000"]
    cycle = ["tail", "a", "b", "c", "a"]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:]), ("self", "self")]
    edges += [rng.holed((rng.choice(VINS[2:]), rng.choice(VINS))) for _ in range(18)]
    return [
        (correction_id, *edge, rng.choice(TIMESTAMPS[:2]))
        for correction_id, edge in enumerate(edges)
    ]


def _generate_read_requests(rng: _RandomDataGenerator) -> list[tuple]:
    column_names = [
        "speed",
        "fuel_level",
        "location_name",
        "engine_temp",
        "SPEED",
        "vin",
        None,
    ]
    rows = []
    for read_id in range(150):
        vin_range = [rng.vin(), rng.vin()]
        time_range = [rng.time(), rng.time()]
        if rng.random() < 0.85:
            vin_range = sorted(vin_range)
            time_range = sorted(time_range)
        (columns,) = rng.holed((rng.choices(column_names, k=rng.randint(0, 4)),))
        rows.append(
            (
                read_id,
                rng.time(),
                *vin_range,
                *rng.holed(time_range, share=0.25),
                columns,
            )
        )
    return rows


def _generate_ranges(rng: _RandomDataGenerator) -> list[tuple]:
    rows = [("whole", "all", "", "z"), ("backwards", "only", "b", "a")]
    for layout_name in ("next", "draft"):
        for fragment in ["unplaced", *dict.fromkeys(EDGE_CASE_FRAGMENTS)]:
            bounds = rng.choices(VINS[:13], k=2)
            rows.append(
                (
                    layout_name,
                    fragment,
                    *(sorted(bounds) if rng.random() < 0.8 else bounds),
                )
            )
    return rows


def _generate_orders_and_lineitems(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    keys = [
        -LONG_MAX - 1,
        -(2**62) - 1,
        -(2**62),
        *range(-3, 20),
        2**62 - 1,
        2**62,
        LONG_MAX,
    ]
    orders = [
        (
            key,
            *rng.holed(
                (7, rng.choice(LOCATION_NAMES), 1.5, rng.time(), "1-URGENT"), share=0.4
            ),
        )
        for key in keys
    ]
    line_items = [
        (
            rng.choice([*keys[:12], 99]),
            1,
            1,
            *rng.holed((rng.randint(1, 3),), share=0.2),
        )
        + rng.holed(
            (1.0, 2.0, 0.0, 0.1, rng.choice("Aa"), "F", TIMESTAMPS[1]), share=0.04
        )
        for _ in range(70)
    ]
    return {"orders": orders, "lineitem": line_items}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    keys = dict.fromkeys((rng.time(), rng.vin()) for _ in range(500))
    logs = [(*key, *rng.measures()) for key in keys]
    operational_rows = _pieces(rng, logs, slice(0, 3))
    deleted_rows = _pieces(rng, logs[:80], slice(0, 3))
    return {
        "vehicle_logs": logs,
        "operational_pieces": operational_rows,
        "diagnostic_pieces": _pieces(rng, logs, slice(3, 4)),
        "deleted_records": [
            (*row[:-1], rng.choice(TIMESTAMPS[:2])) for row in deleted_rows
        ],
        "reading_feed": _generate_feed_rows(rng),
        "export_lines": [
            (line_number, rng.choice(["a.csv", "_b é+%.csv", ".c/d.gz", ""]), line)
            for line_number, line in enumerate(EXPORT_LINES)
        ],
        "delete_requests": _generate_delete_requests(rng, operational_rows),
        "vin_corrections": _generate_corrections(rng),
        "read_requests": _generate_read_requests(rng),
        "fragment_ranges": _generate_ranges(rng),
        **_generate_orders_and_lineitems(rng),
    }
