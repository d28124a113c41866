"""Boundary-value and tie-breaking tests with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from piecework.cli import jobs
from tests.support import assert_same_rows, at, reading, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)
ONE_SECOND = timedelta(seconds=1)
V1, V2, V3, V4, V5 = (f"VIN00000{n}" for n in range(1, 6))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: jobs()[job](spark, write_tables(tmp_path, tables))


def operational(vin, ts=at(), speed=50, fragment="H1", stored_at=at(), place="Quay"):
    return fragment, ts, vin, speed, 40, place, stored_at


def diagnostic(vin, ts=at(), temp=90, fragment="H1", stored_at=at()):
    return fragment, ts, vin, temp, stored_at


def build_fragment_tables(readings):
    return {
        "operational_pieces": [operational(row[1], row[0], row[2]) for row in readings],
        "diagnostic_pieces": [diagnostic(row[1], row[0], row[-1]) for row in readings],
    }


def test_loss_run_is_split_only_by_an_intact_reading(run):
    source = [reading(1, minute) for minute in (0, 9000, 9001, 9002)] + [
        reading(2, 9003)
    ]
    assert_same_rows(
        run("loss_runs", vehicle_logs=source, **build_fragment_tables(source[2:3])),
        [
            (V1, at(0), at(9000), 2),
            (V1, at(9002), at(9002), 1),
            (V2, at(9003), at(9003), 1),
        ],
    )


def test_outage_windows_exclude_empty_hours_and_hours_with_exactly_half_lost(run):
    intact_minutes = (0, 61)
    lost_minutes = (59, 60, 62, 120, 240)
    source = [reading(1, minute) for minute in intact_minutes + lost_minutes]
    fragment_tables = build_fragment_tables(source) | {
        "diagnostic_pieces": [diagnostic(V1, at(minute)) for minute in intact_minutes]
    }
    assert_same_rows(
        run("outage_windows", vehicle_logs=source, **fragment_tables),
        [
            ("H1_Diagnostic", at(60), at(180), 4, 3),
            ("H1_Diagnostic", at(240), at(300), 1, 1),
        ],
    )


def test_audit_cutoff_is_exclusive(run):
    first_cutoff = datetime(2025, 3, 17)
    second_cutoff = datetime(2025, 3, 24)
    arrival_times = {
        V1: (first_cutoff - ONE_MICROSECOND, first_cutoff),
        V2: (first_cutoff - ONE_MICROSECOND, second_cutoff),
        V3: (first_cutoff, second_cutoff),
        V4: (first_cutoff, second_cutoff - ONE_MICROSECOND),
        V5: (second_cutoff, second_cutoff + ONE_SECOND),
    }
    result_df = run(
        "audit_delta",
        operational_pieces=[
            operational(vin, stored_at=t) for vin, (t, _) in arrival_times.items()
        ],
        diagnostic_pieces=[
            diagnostic(vin, stored_at=t) for vin, (_, t) in arrival_times.items()
        ],
    )
    statuses = [(V1, "healed"), (V2, "open"), (V3, "new")]
    assert_same_rows(
        result_df, [("H1_Diagnostic", vin, at(), status) for vin, status in statuses]
    )


def test_clock_shift_tolerance_is_inclusive_and_ties_pick_the_earlier_match(run):
    shifts = [
        (V1, ONE_SECOND),
        (V2, ONE_SECOND + ONE_MICROSECOND),
        (V3, ONE_MICROSECOND),
        (V3, -ONE_MICROSECOND),
        (V4, ONE_MICROSECOND),
    ]
    result_df = run(
        "clock_shift_partners",
        operational_pieces=[operational(vin, at() + shift) for vin, shift in shifts],
        diagnostic_pieces=[
            *map(diagnostic, (V1, V2, V3, V4)),
            diagnostic(V4, at() + ONE_MICROSECOND),
        ],
    )
    expected = [
        ("H1", V1, at(), at() + ONE_SECOND, -1_000_000),
        ("H1", V3, at(), at() - ONE_MICROSECOND, 1),
    ]
    assert_same_rows(result_df, expected)


def test_lenient_matching_ignores_only_ascii_case_and_trailing_spaces(run):
    result_df = run(
        "lenient_orphan_report",
        operational_pieces=[operational(vin) for vin in ("a  ", " b", "c\t", "é", "é")],
        diagnostic_pieces=[diagnostic(vin) for vin in ("A", "B", "C", "É")],
    )
    missing_vins = {
        "H1_Diagnostic": (" b", "c\t", "é", "é"),
        "H1_Operational": ("B", "C", "É"),
    }
    assert_same_rows(
        result_df,
        [
            ("H1", vin, at(), piece)
            for piece in missing_vins
            for vin in missing_vins[piece]
        ],
    )


def test_orphan_causes_reports_the_first_matching_cause(run):
    result_df = run(
        "orphan_causes",
        diagnostic_pieces=[diagnostic(vin) for vin in (V1, V2, V3, V4, V5)],
        deleted_records=[operational(V1)],
        operational_pieces=[
            *(operational(vin, fragment="H2") for vin in (V1, V2)),
            *(operational(f" {vin.lower()}") for vin in (V2, V3)),
            *(operational(vin, at() + ONE_SECOND) for vin in (V3, V4)),
            operational(V5, at() + ONE_SECOND + ONE_MICROSECOND),
        ],
    )
    causes = ["deleted", "misplaced", "misspelt", "clock_shift", "unexplained"]
    missing_operational_df = result_df.where(
        "missing_fragment = 'H1_Operational'"
    ).select("vin", "cause")
    assert_same_rows(missing_operational_df, zip((V1, V2, V3, V4, V5), causes))


def test_last_known_temp_lookback_includes_exactly_ten_minutes(run):
    temp_readings = [
        (V1, at(-10), 71),
        (V2, at(-10) - ONE_MICROSECOND, 72),
        (V4, at() + ONE_MICROSECOND, 74),
    ]
    temp_readings += [
        (V3, at(-3), 99),
        (V3, at(-2), 73),
        (V3, at(-2), 70),
        (V3, at(-1), None),
    ]
    result_df = run(
        "best_effort_rebuild",
        operational_pieces=[operational(vin) for vin in (V1, V2, V3, V4)],
        diagnostic_pieces=[diagnostic(*row) for row in temp_readings],
    )
    last_known_df = result_df.where("completeness = 'operational_only'").select(
        "vin", "last_known_temp"
    )
    assert_same_rows(last_known_df, [(V1, 71), (V2, None), (V3, 73), (V4, None)])


def test_read_request_vin_range_is_inclusive_and_time_range_is_half_open(run):
    readings = [reading(1, 0, 10, 71), reading(2, 1, 20, 72), reading(3, 2, None, 73)]
    request_bounds = [
        (V1, V3, None, None),
        (V1, V3, at(1), at(2)),
        (V3, V3, at(2), None),
    ]
    request_bounds += [(V3, V1, None, None), (V1, V3, at(1), at(1))]
    requests = [
        (request_id, at(), *bounds, None)
        for request_id, bounds in enumerate(request_bounds)
    ]
    expected = [
        (3, 15.0, 73),
        (1, 20.0, 72),
        (1, None, 73),
        (0, None, None),
        (0, None, None),
    ]
    result_df = run(
        "answer_read_requests",
        read_requests=requests,
        **build_fragment_tables(readings),
    )
    assert_same_rows(
        result_df,
        [(request_id, *aggregates) for request_id, aggregates in enumerate(expected)],
    )


def test_ranges_that_share_only_a_bound_overlap(run):
    layouts = {
        "sound": [(V1, V1), (V2, V3)],
        "touching": [(V1, V2), (V2, V3)],
        "inverted": [(V1, V2), (V3, V1)],
    }
    ranges = [
        (name, f"F{n}", *bounds)
        for name in layouts
        for n, bounds in enumerate(layouts[name])
    ]
    assert_same_rows(
        run(
            "check_layouts",
            fragment_ranges=ranges,
            vehicle_logs=[*map(reading, (1, 2, 3))],
        ),
        [
            ("sound", 2, 0, 0, 0, 0, 2, "PASS"),
            ("touching", 2, 0, 1, 0, 1, 2, "FAIL"),
            ("inverted", 2, 1, 0, 1, 0, 2, "FAIL"),
        ],
    )


def test_each_recovery_stage_repairs_one_reading(run):
    result_df = run(
        "recover_and_reaudit",
        deleted_records=[operational(V1), operational(V1, speed=1), operational(V5)],
        operational_pieces=[
            operational(f"{V2.lower()} "),
            operational(V3, fragment="H4"),
            operational(V4, at() + ONE_SECOND),
            *map(operational, (V5, V5, "stray")),
        ],
        diagnostic_pieces=[diagnostic(vin) for vin in (V1, V2, V3, V4, V5)],
    )
    assert result_df.collect() == [
        ("found", 6, 5, 8, 2, "FAIL"),
        ("restored", 7, 5, 7, 3, "FAIL"),
        ("respelt", 7, 5, 5, 4, "FAIL"),
        ("moved", 6, 5, 2, 5, "FAIL"),
        ("retimed", 6, 5, 0, 6, "PASS"),
        ("deduplicated", 5, 5, 0, 5, "PASS"),
    ]


def test_export_round_trips_special_characters_and_overwrites_previous_output(
    spark, tmp_path
):
    locations = [
        None,
        *sorted(["", " ", ' a,"b" ', "x\ny\r\nz\r", '""', "\\", "\\N", "#\x00", "é"]),
    ]
    deleted_rows = [
        operational(V1, at() + ONE_MICROSECOND, place=location)
        for location in locations
    ]
    for rows in (deleted_rows, []):
        data_dir = write_tables(tmp_path / f"in{len(rows)}", {"deleted_records": rows})
        listing_df = jobs()["export_audit_listings"](spark, data_dir, str(tmp_path))
        expected = [
            (n, at() + ONE_MICROSECOND, row[5]) for n, row in enumerate(rows, start=1)
        ]
        assert_same_rows(
            listing_df.select("row_position", "ts", "location_name"), expected
        )
    (summary_path,) = (tmp_path / "listings" / "summary").glob("*.csv")
    assert summary_path.read_text() == "missing_fragment,error_type,error_count\n"
