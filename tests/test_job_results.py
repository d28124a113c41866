"""Test every job's result on the supplied, edge-case and empty datasets.

Results are checked against reference SQL, a brute-force implementation, or error bounds.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from math import isfinite, sqrt
from statistics import fmean

import pytest

from piecework.cli import jobs
from piecework.plans import result_sql
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_test_data_dir,
    write_tables,
)

pytestmark = pytest.mark.parametrize("dataset", ["supplied", "awkward", "empty"])

ALL_FRAGMENTS_SQL = """(
    SELECT fragment_name || '_Operational' AS piece_name, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT fragment_name || '_Diagnostic' AS piece_name, * FROM diagnostic_pieces)"""
JOINED_FRAGMENTS_SQL = (
    "(FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts))"
)
OUTCOMES_SQL = f"""(
    SELECT s.*, NOT EXISTS (
        FROM {JOINED_FRAGMENTS_SQL} p WHERE (p.fragment_name, p.vin, p.ts) = (s.fragment_name, s.vin, s.ts)
    ) AS was_lost FROM ({result_sql("fragment_horizontal")}) s)"""


def parametrize_jobs(*names):
    return pytest.mark.parametrize("job", names)


@pytest.fixture(scope="module")
def data_dirs(spark, tmp_path_factory):
    return {
        "supplied": get_test_data_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Yield a future per selected (job, dataset). Small jobs mostly wait, so they run concurrently."""

    def run_job(job, dataset):
        result_df = jobs()[job](spark, data_dirs[dataset])
        return result_df.dtypes, result_df.collect()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["job"], params["dataset"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(runs, job, dataset):
    return runs[job, dataset].result()[1]


@pytest.fixture
def ask(data_dirs, dataset):
    connection = connect_duckdb(data_dirs[dataset])
    return lambda sql: connection.sql(sql).fetchall()


@parametrize_jobs(*filter(result_sql, jobs()))
def test_result_matches_reference_sql(runs, job, dataset, data_dirs):
    assert_matches_sql(
        *runs[job, dataset].result(), result_sql(job), data_dirs[dataset]
    )


@parametrize_jobs("list_records")
def test_listing_is_ordered_by_row_position(rows):
    assert [row.row_position for row in rows] == list(range(1, len(rows) + 1))


@parametrize_jobs("generate_logs")
def test_generated_vin_count_matches_source_row_count(rows, ask):
    assert [(len({row.vin for row in rows}),)] == ask(
        "SELECT count(*) FROM vehicle_logs"
    )


@parametrize_jobs("load_table")
def test_batch_outcomes_match_sequential_loading(rows, ask):
    feed = ask("SELECT * EXCLUDE (message_id, received_at) FROM reading_feed")
    assert_same_rows(
        rows,
        brute_force.compute_batch_outcomes(
            feed, ask("SELECT ts, vin FROM vehicle_logs")
        ),
    )


@parametrize_jobs("loss_incidents")
def test_loss_incidents_match_brute_force(rows, ask):
    lost_readings = ask(
        f"SELECT ts, vin, location_name FROM vehicle_logs ANTI JOIN {JOINED_FRAGMENTS_SQL} USING (vin, ts)"
    )
    assert_same_rows(rows, brute_force.find_incidents(lost_readings))


@parametrize_jobs("minimax_ranges")
def test_minimax_ranges_match_brute_force(rows, ask):
    vins = (vin for (vin,) in ask("SELECT vin FROM vehicle_logs"))
    assert_same_rows(rows, brute_force.minimax_ranges(vins, parts=8))


@parametrize_jobs("slice_digests")
def test_checksums_match_if_and_only_if_rows_match(rows, ask):
    slice_rows = defaultdict(lambda: (Counter(), Counter()))
    columns = "piece_name, vin, ts, speed, fuel_level, location_name, engine_temp"
    for side, table in enumerate(
        [f"({result_sql('fragment_hybrid')})", ALL_FRAGMENTS_SQL]
    ):
        for piece, vin, ts, *measures in ask(f"SELECT {columns} FROM {table}"):
            slice_rows[piece, vin, ts.date()][side][(ts, *measures)] += 1
    expected = [
        (*key, a.total(), b.total(), a == b) for key, (a, b) in slice_rows.items()
    ]
    assert_same_rows([(*row[:5], row.is_equal) for row in rows], expected)
    for row in rows:
        assert row.is_equal == (row.expected_digest == row.stored_digest)
        assert len(row.expected_digest) <= 128 and len(row.stored_digest) <= 128


@parametrize_jobs("compact_pieces")
def test_compaction_preserves_rows_and_merges_daily_files(rows, ask):
    expected = ask(f"""
        SELECT piece_name, count(*), count(DISTINCT (vin, ts)), min(vin), max(vin),
               count(DISTINCT stored_at::DATE), 1
        FROM {ALL_FRAGMENTS_SQL} GROUP BY 1""")
    assert_same_rows(rows, expected)


@parametrize_jobs("audit_during_writes")
def test_concurrent_writes_are_not_reported_as_unexplained_losses(rows, ask):
    audits = defaultdict(lambda: defaultdict(Counter))
    for row in rows:
        for metric in ("record_count", "missing_count", "unexplained_count"):
            audits[row.meanwhile][metric][row.piece_name] = row[metric]
    baseline, after_load, after_delete = (
        audits[name] for name in ("loading", "deleting", "nothing")
    )
    report_sql = result_sql("orphan_report")
    losses = ask(
        f"SELECT missing_fragment, count(DISTINCT (vin, ts)) FROM ({report_sql}) GROUP BY 1"
    )
    assert (
        baseline["unexplained_count"]
        == baseline["missing_count"]
        == Counter(dict(losses))
    )
    assert (
        after_load["unexplained_count"]
        == after_load["missing_count"]
        == baseline["missing_count"]
    )
    assert after_delete["unexplained_count"] <= after_load["unexplained_count"]
    assert all(row.validation_result == "PASS" for row in rows)
    if rows:
        assert (
            baseline["record_count"]
            < after_load["record_count"]
            > after_delete["record_count"]
        )


@parametrize_jobs("rank_layout_designs")
def test_designs_are_ranked_against_the_current_layout(rows):
    assert [row.design_rank for row in rows] == list(range(1, len(rows) + 1))
    assert all(a.score <= b.score for a, b in pairwise(rows))
    assert set(Counter(row.layout_name for row in rows).values()) == {15}
    assert "proposed: draft" not in {row.layout_name for row in rows}
    current_key = ("in use", "engine_temp | fuel_level,location_name,speed")
    (current,) = (
        row for row in rows if (row.layout_name, row.column_groups) == current_key
    )
    assert (current.read_cost_ratio, current.moved_share) == (1, 0)


@parametrize_jobs("approx_range_bounds")
def test_range_bounds_are_within_one_percent_rank_error(rows, ask):
    vins = sorted(vin for (vin,) in ask("SELECT vin FROM vehicle_logs"))
    assert sorted(row.cut_number for row in rows) == (
        list(range(1, 16)) if vins else []
    )
    for cut_number, bound in rows:
        assert bound in vins
        assert bisect_left(vins, bound) <= (cut_number / 16 + 0.01) * len(vins)
        assert bisect_right(vins, bound) >= (cut_number / 16 - 0.01) * len(vins)


@parametrize_jobs("approx_vehicle_counts")
def test_vehicle_estimates_are_within_five_percent(rows, ask):
    exact_counts = ask(f"""
        SELECT piece_name, coalesce(day, 'all'), count(*), count(DISTINCT vin)
        FROM (SELECT *, ts::DATE::TEXT AS day FROM {ALL_FRAGMENTS_SQL})
        GROUP BY GROUPING SETS ((piece_name, day), (piece_name))""")
    for row, (*expected_fields, vehicle_count) in zip(
        sorted(rows), sorted(exact_counts), strict=True
    ):
        assert list(row[:3]) == expected_fields
        assert row.vehicle_estimate == pytest.approx(vehicle_count, rel=0.05)


@parametrize_jobs("approx_orphan_screen")
def test_orphan_screen_has_no_false_positives_and_high_recall(rows, ask):
    losses = set(
        ask(f"SELECT missing_fragment, vin, ts FROM ({result_sql('orphan_report')})")
    )
    detected = set(map(tuple, rows))
    assert len(detected) == len(rows) and detected <= losses
    loss_counts = Counter(piece for piece, *_ in losses)
    for piece, false_negatives in Counter(
        piece for piece, *_ in losses - detected
    ).items():
        assert false_negatives <= max(3, 0.05 * loss_counts[piece])


@parametrize_jobs("approx_pair_lag")
def test_lag_percentiles_are_within_rank_error_bounds(rows, ask):
    lags = dict(ask("""
        SELECT fragment_name, list(lag ORDER BY lag) FROM (
            SELECT fragment_name,
                   abs(epoch_us(min(o.stored_at)) - epoch_us(min(d.stored_at))) AS lag
            FROM operational_pieces o JOIN diagnostic_pieces d USING (fragment_name, vin, ts)
            GROUP BY fragment_name, vin, ts
        ) GROUP BY 1"""))
    assert sorted(row[:2] for row in rows) == [
        (f, p) for f in sorted(lags) for p in (50, 90, 99)
    ]
    for fragment, percentile, key_count, lag in rows:
        assert key_count == len(lags[fragment])
        assert (
            bisect_left(lags[fragment], lag)
            <= (percentile / 100 + 0.002) * key_count + 1
        )
        assert (
            bisect_right(lags[fragment], lag)
            >= (percentile / 100 - 0.002) * key_count - 1
        )


@parametrize_jobs("approx_heavy_vehicles")
def test_heavy_hitters_include_frequent_vehicles_and_exclude_rare_ones(rows, ask):
    estimates = {(row.fragment_name, row.vin): row for row in rows}
    exact_counts = ask("""
        SELECT fragment_name, vin, count(*), sum(count(*)) OVER (PARTITION BY fragment_name)
        FROM operational_pieces GROUP BY 1, 2""")
    for fragment, vin, count, fragment_size in exact_counts:
        if estimate := estimates.pop((fragment, vin), None):
            assert (
                count >= 0.005 * fragment_size
                and estimate.fragment_rows == fragment_size
            )
            assert abs(estimate.row_estimate - count) <= 0.005 * fragment_size
        else:
            assert count < 0.01 * fragment_size
    assert not estimates


@parametrize_jobs("learn_engine_temp")
def test_temperature_predictions_outperform_the_mean_baseline(rows, ask, dataset):
    orphans = ask("""
        SELECT DISTINCT fragment_name, vin, ts, engine_temp
        FROM operational_pieces ANTI JOIN diagnostic_pieces USING (fragment_name, vin, ts)
        LEFT JOIN vehicle_logs USING (vin, ts)""")
    assert_same_rows([(*row[:3], row.source_temp) for row in rows], orphans)
    assert all(isfinite(row.predicted_temp) for row in rows)
    if dataset == "supplied":
        ((mean_temp,),) = ask("SELECT avg(engine_temp) FROM diagnostic_pieces")
        labeled_rows = [row for row in rows if row.source_temp is not None]
        mae = fmean(abs(row.predicted_temp - row.source_temp) for row in labeled_rows)
        assert mae < 0.35 * fmean(
            abs(mean_temp - row.source_temp) for row in labeled_rows
        )


@parametrize_jobs("learn_suspect_values")
def test_corrupted_temperatures_get_the_highest_anomaly_scores(rows, ask, dataset):
    expected = ask("""
        SELECT DISTINCT fragment_name, vin, ts, d.engine_temp, l.engine_temp
        FROM diagnostic_pieces d SEMI JOIN operational_pieces USING (fragment_name, vin, ts)
        LEFT JOIN vehicle_logs l USING (vin, ts) WHERE d.engine_temp IS NOT NULL""")
    assert_same_rows([(*row[:4], row.source_temp) for row in rows], expected)
    assert all(isfinite(row.suspicion) for row in rows)
    if dataset == "supplied":
        labeled_rows = [row for row in rows if row.source_temp is not None]
        corrupted_scores = [
            row.suspicion
            for row in labeled_rows
            if abs(row.engine_temp - row.source_temp) >= 10
        ]
        intact_scores = [
            row.suspicion for row in labeled_rows if row.engine_temp == row.source_temp
        ]
        assert brute_force.compute_roc_auc(corrupted_scores, intact_scores) > 0.98
