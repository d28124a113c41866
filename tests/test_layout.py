from dataclasses import replace

import pytest

from piecework.fleet import LAYOUT, OPERATIONAL
from piecework.layout import ColumnGroup, KeyRange
from piecework.operators.fragment import compute_equal_width_ranges, fragment_for_key
from piecework.sources.generator import build_scaled_layout
from tests.support import create_df


@pytest.mark.parametrize(
    "ranges, complaint",
    [
        ([("A", "a", "m"), ("B", "m", "z")], "overlap"),
        ([("B", "f", "g"), ("A", "a", "z")], "overlap"),
        ([("A", "a", "b"), ("A", "c", "d")], "repeat"),
    ],
)
def test_rejects_invalid_key_ranges(ranges, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(LAYOUT, ranges=tuple(KeyRange(*bounds) for bounds in ranges))


@pytest.mark.parametrize(
    "others",
    [
        [],
        [("Engine", ("engine_temp", "speed"))],
        [("Engine", ("engine_temp", "vin"))],
        [("Engine", ("engine_temp", "oil"))],
        [("Engine", ("engine_temp",)), ("Empty", ())],
        [("operational", ("engine_temp",))],
        [("Engine/Bay", ("engine_temp",))],
    ],
)
def test_rejects_invalid_column_groups(others):
    with pytest.raises(ValueError, match="group"):
        replace(
            LAYOUT, groups=(OPERATIONAL, *(ColumnGroup(*group) for group in others))
        )


def test_rejects_unknown_key_columns():
    with pytest.raises(ValueError, match="key"):
        replace(LAYOUT, key=("vin", "serial"))


def test_scaled_layout_equals_default_layout_at_ten_thousand_rows():
    assert build_scaled_layout(10_000) == LAYOUT


def test_scaled_layout_widens_vin_padding_for_larger_sizes():
    assert build_scaled_layout(1_000_000).ranges[0] == KeyRange(
        "H1", "VIN0000001", "VIN0250000"
    )


def test_fragment_for_key_handles_unsorted_ranges_with_gaps(spark):
    ranges = [KeyRange(f"R{n}", f"{n}2", f"{n}6") for n in (7, 1, 4, 3, 9)]
    ranges.append(KeyRange("backwards", "5", "2"))
    values = [f"{n:02d}" for n in range(100)]
    fragment_col = fragment_for_key(replace(LAYOUT, ranges=tuple(ranges)))
    result_df = create_df(spark, "vin string", [(value,) for value in values]).select(
        "vin", fragment_col
    )
    expected = {
        v: next((r.name for r in ranges if r.low <= v <= r.high), None) for v in values
    }
    assert dict(result_df.collect()) == expected


def test_equal_width_ranges_may_be_empty(spark):
    ranges = compute_equal_width_ranges(spark.range(5, 7), "id", parts=4)
    assert [(r.name, r.low) for r in ranges if r.low <= r.high] == [
        ("H1", 5),
        ("H3", 6),
    ]
