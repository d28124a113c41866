"""Compare range reads with brute-force results, using a small task size to force many tasks."""

from random import Random
from statistics import fmean

from piecework.fleet import LAYOUT
from piecework.operators import reads
from piecework.operators.fragment import split
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    create_logs_df,
    measured,
    reading,
)


def test_aggregation_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(reads, "COPIES_PER_TASK", 100, raising=False)
    rng = Random(4)
    minutes = [day * 1440 + minute for day in range(5) for minute in range(10)]
    rows = [
        reading(vin, minute, rng.randrange(120), rng.randrange(10_000))
        for vin in range(1, 61)
        for minute in minutes
    ]
    requests, expected = [], []
    for request_id in range(100):
        low, high = (f"VIN{vin:06d}" for vin in sorted(rng.choices(range(1, 61), k=2)))
        start, end = map(at, sorted(rng.sample(minutes, 2)))
        requests.append((request_id, at(), low, high, start, end, None))
        matches = [
            row for row in rows if low <= row[1] <= high and start <= row[0] < end
        ]
        expected.append(
            (
                request_id,
                len(matches),
                fmean(r[2] for r in matches),
                max(r[5] for r in matches),
            )
        )

    pieces = split(create_logs_df(spark, rows), LAYOUT)
    with measured(spark) as metrics:
        actual = reads.aggregate_read_requests(
            create_df(spark, "read_requests", requests), pieces
        ).collect()
    assert_same_rows(actual, expected)
    assert metrics.most_tasks >= len(rows) / 100
