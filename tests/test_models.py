from statistics import fmean

import pytest

from piecework.fleet import LAYOUT
from piecework.models import growth, loss_risk, temperature
from piecework.operators.advice import DesignSearchConfig, rank_designs
from piecework.operators.fragment import split
from piecework.plans.estimates import train_loss_risk_model
from piecework.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.brute_force import compute_roc_auc
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    create_logs_df,
    reading,
    get_test_data_dir,
    write_tables,
)


def test_saved_temperature_model_learns_speed_slope_and_vehicle_offsets(spark, store):
    clean_rows = [
        reading(v, n, speed=4 * n, temp=70 + n + 10 * v)
        for v in (1, 2)
        for n in range(25)
    ]
    outlier_rows = [reading(1, 30, speed=255), reading(1, 31, temp=-40)]
    temperature.fit(
        store,
        temperature.build_features(
            split(create_logs_df(spark, clean_rows + outlier_rows), LAYOUT)
        ),
    )
    expected = {
        ("VIN000001", 40): 90,
        ("VIN000002", 40): 100,
        ("new", 80): 105,
        ("VIN000001", None): 92,
    }
    test_df = create_df(
        spark,
        "vin string, speed int, location_name string",
        [(*features, None) for features in expected],
    )
    predictions = temperature.predict(
        Store(spark, store.root).snapshot(), test_df
    ).collect()
    assert {row[:2]: row.predicted_temp for row in predictions} == pytest.approx(
        expected, abs=0.5
    )


def test_loss_risk_auc_and_calibration_on_holdout_week(spark, store):
    scored_rows = (
        train_loss_risk_model(spark, get_test_data_dir("sf0.1"), store.root)
        .select("was_lost", "loss_risk")
        .collect()
    )
    positives, negatives = (
        [risk for was_lost, risk in scored_rows if was_lost == label]
        for label in (True, False)
    )
    assert compute_roc_auc(positives, negatives) > 0.62
    assert fmean(positives + negatives) == pytest.approx(
        len(positives) / len(scored_rows), rel=0.2
    )
    unseen_df = create_df(
        spark, "fragment_name string, location_name string, vin string", [("", "", "")]
    )
    assert 0.02 < loss_risk.predict(store.snapshot(), unseen_df).first().loss_risk < 0.1


def test_loss_risk_has_no_label_leakage(spark, tmp_path):
    tables = generate_edge_case_tables()
    cutoff = at(days=8)
    pre_cutoff_rows = [row for row in tables["diagnostic_pieces"] if row[1] < cutoff]
    baseline_df, all_lost_df = (
        train_loss_risk_model(
            spark, write_tables(tmp_path / name, dataset), cutoff=cutoff
        ).drop("was_lost")
        for name, dataset in {
            "a": tables,
            "b": {**tables, "diagnostic_pieces": pre_cutoff_rows},
        }.items()
    )
    assert_same_rows(baseline_df, all_lost_df.collect())


def test_forecast_from_a_single_day_is_flat(spark):
    forecast_df = growth.forecast_daily_rows(
        create_logs_df(spark, [reading(1), reading(2)]), LAYOUT, "ts", 1
    )
    tomorrow = at(days=1).date()
    assert_same_rows(
        forecast_df, [(f"H{k}", tomorrow, 0.0, 2.0 * (k == 1)) for k in (1, 2, 3, 4)]
    )


def test_design_read_costs_match_brute_force(spark):
    tables = generate_edge_case_tables()
    config = DesignSearchConfig(fragment_counts=(3,), cost_per_opened_piece=50)
    input_dfs = (
        create_df(spark, name, tables[name])
        for name in ("vehicle_logs", "read_requests", "fragment_ranges")
    )
    ranking, fragments = (
        df.collect() for df in rank_designs(*input_dfs, LAYOUT, config)
    )

    def compute_read_cost(layout_name, column_groups):
        total = 0
        for _, _, low, high, _, _, column_names in tables["read_requests"]:
            requested_columns = set(column_names or []) & set(LAYOUT.measures) or set(
                LAYOUT.measures
            )
            groups = [
                g.split(",")
                for g in column_groups.split(" | ")
                if requested_columns & set(g.split(","))
            ]
            cost_per_row = sum(
                2 + len(g) for g in groups
            ) + config.cost_per_joined_row * (len(groups) - 1)
            total += sum(
                config.cost_per_opened_piece * len(groups)
                + cost_per_row * f.record_count
                for f in fragments
                if f.layout_name == layout_name
                and max(low, f.vin_low) <= min(high, f.vin_high)
            )
        return total

    baseline_cost = compute_read_cost(
        "in use", "engine_temp | fuel_level,location_name,speed"
    )
    assert "proposed: whole" in {design.layout_name for design in ranking}
    for design in ranking:
        expected = (
            compute_read_cost(design.layout_name, design.column_groups) / baseline_cost
        )
        assert design.read_cost_ratio == pytest.approx(expected)
