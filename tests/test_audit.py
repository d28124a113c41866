"""Test how each type of fragment corruption affects the rebuilt table and the audit result."""

from dataclasses import replace
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from piecework.fleet import LAYOUT
from piecework.layout import ColumnGroup, KeyRange, Pieces
from piecework.operators import audit, verdicts
from piecework.operators.fragment import count_rows, count_rows_per_piece, split
from piecework.operators.rebuild import rebuild
from tests.support import assert_same_rows, create_logs_df, reading

# One reading per key range boundary, plus a second for vehicle 5001.
# Each reading's minute, speed and temperature equal its 1-based index.
VINS = [1, 2500, 2501, 5000, 5001, 5001, 7500, 7501, 10000]
READINGS = [
    reading(vin, minute=n, speed=n, temp=n) for n, vin in enumerate(VINS, start=1)
]


def matches_reading(reading_id):
    return F.minute("ts") == reading_id


def keep(rows):
    return rows


def drop(*reading_ids):
    return lambda rows: rows.where(~F.minute("ts").isin(*reading_ids))


def corrupt_reading(reading_id, column, value):
    return lambda rows: rows.withColumn(
        column, F.when(matches_reading(reading_id), value).otherwise(rows[column])
    )


def repeat(reading_id):
    return lambda rows: rows.union(rows.where(matches_reading(reading_id)))


def create_corrupted_fragments(spark, *transforms, layout=LAYOUT):
    fragments = split(create_logs_df(spark, READINGS), layout)
    return Pieces(
        layout,
        {
            g.name: transform(rows)
            for (g, rows), transform in zip(fragments, transforms)
        },
    )


AUDIT_CASES = {
    "intact": (keep, keep, 9, {}),
    "operational half lost": (drop(5), keep, 8, {"H3_Operational": 1}),
    "diagnostic half lost": (keep, drop(1), 8, {"H1_Diagnostic": 1}),
    "losses on both sides": (
        drop(5),
        drop(1),
        7,
        {"H1_Diagnostic": 1, "H3_Operational": 1},
    ),
    "both halves lost": (drop(5), drop(5), 8, {}),
    "half in the wrong fragment": (
        corrupt_reading(5, "fragment_name", "H2"),
        keep,
        8,
        {"H2_Diagnostic": 1, "H3_Operational": 1},
    ),
    "half stored twice": (repeat(5), keep, 10, {}),
    "both halves stored twice": (repeat(5), repeat(5), 12, {}),
    "orphan stored twice": (repeat(5), drop(5), 8, {"H3_Diagnostic": 2}),
    "value lost": (corrupt_reading(5, "speed", None), keep, 9, {}),
    "whole piece lost": (drop(5, 6, 7), keep, 6, {"H3_Operational": 3}),
}


@pytest.mark.parametrize("case", AUDIT_CASES)
def test_scorecard_for_each_corruption_scenario(spark, case):
    operational_transform, diagnostic_transform, rebuilt_count, losses = AUDIT_CASES[
        case
    ]
    fragments = create_corrupted_fragments(
        spark, operational_transform, diagnostic_transform
    )
    scorecard_df = verdicts.build_scorecard(
        count_rows(create_logs_df(spark, READINGS)),
        audit.count_rebuilt_rows(fragments),
        count_rows(rebuild(fragments)),
        audit.loss_summary(audit.orphan_report(fragments)),
    )
    loss_summary = "; ".join(
        f"{fragment} = {count} records" for fragment, count in losses.items()
    )
    expected_counts = [
        str(count) for count in (9, rebuilt_count, rebuilt_count, sum(losses.values()))
    ]
    expected_outcome = (
        [loss_summary, "FAIL"] if losses else ["No missing records", "PASS"]
    )
    assert [
        row.result for row in scorecard_df.collect()
    ] == expected_counts + expected_outcome


def test_rebuild_from_intact_fragments_matches_source(spark):
    assert_same_rows(rebuild(create_corrupted_fragments(spark, keep, keep)), READINGS)


def test_empty_fragment_has_zero_row_count(spark):
    counts = dict(
        count_rows_per_piece(
            create_corrupted_fragments(spark, drop(5, 6, 7), keep)
        ).collect()
    )
    assert (len(counts), counts["H3_Operational"], counts["H3_Diagnostic"]) == (8, 0, 3)


def test_out_of_range_key_fails_count_check_but_passes_audit(spark):
    source_df = create_logs_df(spark, [*READINGS, reading(10001)])
    fragments = split(source_df, LAYOUT)
    count_check_df = verdicts.compare_counts(
        count_rows(source_df), audit.count_rebuilt_rows(fragments)
    )
    assert count_check_df.collect() == [(10, 9, "FAIL")]
    assert verdicts.compute_loss_status(
        audit.loss_summary(audit.find_losses(fragments))
    ).first() == ("PASS",)


def test_orphan_report_cites_first_of_three_column_groups_containing_the_record(spark):
    groups = [
        ("A", ("speed",)),
        ("B", ("fuel_level", "location_name")),
        ("C", ("engine_temp",)),
    ]
    layout = replace(LAYOUT, groups=tuple(ColumnGroup(*group) for group in groups))
    fragments = create_corrupted_fragments(
        spark, drop(1, 9), drop(1, 9), drop(3, 9), layout=layout
    )
    report_df = audit.orphan_report(fragments).select(
        "missing_fragment", "missing_column", "description"
    )
    expected = [
        ("H1_A", "speed", "C record exists, but matching A record is missing."),
        (
            "H1_B",
            "fuel_level, location_name",
            "C record exists, but matching B record is missing.",
        ),
        ("H2_C", "engine_temp", "A record exists, but matching C record is missing."),
    ]
    assert_same_rows(report_df, expected)
    assert rebuild(fragments).count() == 6


@pytest.mark.parametrize("seed", range(4))
def test_orphan_report_matches_removed_rows_for_random_layouts(spark, seed):
    rng = Random(seed)
    measures = rng.sample(LAYOUT.measures, 4)
    groups = tuple(
        ColumnGroup(f"G{n}", tuple(measures[n :: seed + 1])) for n in range(seed + 1)
    )
    bounds = pairwise([0, *sorted(rng.sample(range(1, 30), 2 * seed)), 30])
    ranges = tuple(
        KeyRange(f"R{start}", f"VIN{start:06d}", f"VIN{end - 1:06d}")
        for start, end in bounds
    )
    layout = replace(LAYOUT, ranges=ranges, groups=groups)
    readings = [
        reading(rng.randrange(30), minute, speed=minute) for minute in range(60)
    ]
    removed_by_group = {group.name: set(rng.sample(range(60), 20)) for group in groups}

    intact_fragments = split(
        create_logs_df(spark, readings).repartition(seed + 1), layout
    )
    fragments = Pieces(
        layout,
        {g.name: drop(*removed_by_group[g.name])(rows) for g, rows in intact_fragments},
    )

    removed_from_any = set.union(*removed_by_group.values())
    removed_from_all = set.intersection(*removed_by_group.values())
    assert_same_rows(
        rebuild(fragments),
        [r for n, r in enumerate(readings) if n not in removed_from_any],
    )
    missing_group = F.substring_index("missing_fragment", "_", -1)
    report_df = audit.orphan_report(fragments).select(missing_group, F.minute("ts"))
    assert_same_rows(
        report_df,
        [
            (g, n)
            for g, removed_ids in removed_by_group.items()
            for n in removed_ids - removed_from_all
        ],
    )
