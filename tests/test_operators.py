"""Compare generic operators with brute-force results, using tiny tasks to cover every code path."""

from collections import Counter, defaultdict
from datetime import timedelta
from hashlib import md5
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from piecework.fleet import TABLE_RULES
from piecework.operators import balance, graph, keyed, ranges, sampling
from piecework.operators.admission import classify_batches
from piecework.operators.advice import DesignSearchConfig
from piecework.operators.ordering import add_running_totals
from piecework.operators.timeline import (
    asof_join_backward,
    asof_join_nearest,
    find_one_to_one_matches,
)
from tests import brute_force
from tests.support import assert_same_rows, at, create_df, create_logs_df, reading

BETWEEN_CONDITION = ranges.RangeColumns("x", "low", "high")


@pytest.fixture
def dice():
    return Random(7)


def test_running_totals_carry_across_blocks(spark, dice):
    terms = [dice.choice([None, -5, 3, 2**40]) for _ in range(200)]
    df = create_df(
        spark, "n int, term long", dice.sample(list(enumerate(terms)), len(terms))
    )
    totals_df = add_running_totals(df, ["n"], {"total": F.col("term")}).select(
        "n", "total"
    )
    assert_same_rows(totals_df, enumerate(accumulate(term or 0 for term in terms)))


def test_replicate_rows_spreads_hot_row_across_partitions(spark):
    hot_count = 12 * keyed.COPIES_PER_CHUNK + 1
    df = create_df(
        spark,
        "name string, times long",
        [("hot", hot_count), ("one", 1), ("none", 0), (None, 2)],
    )
    replicated_df = keyed.replicate_rows(df, "times", "copy").withColumn(
        "task", F.spark_partition_id()
    )
    stats_df = replicated_df.groupBy("name").agg(
        F.count("*"), F.sum("copy"), F.min("task") < F.max("task")
    )
    expected = [
        ("hot", hot_count, sum(range(hot_count)), True),
        ("one", 1, 0, False),
        (None, 2, 1, False),
    ]
    assert_same_rows(stats_df, expected)


@pytest.fixture
def points_and_ranges(spark, dice):
    points = [(x,) for x in dice.sample(range(200), 90)]
    intervals = [
        (n, dice.randrange(-5, 205), dice.randrange(-5, 205)) for n in range(120)
    ]
    intervals += [(-1, -5, 205), (-2, points[0][0], points[0][0])]
    matches = [
        (x, n) for (x,) in points for n, low, high in intervals if low <= x <= high
    ]
    return (
        create_df(spark, "x int", points),
        create_df(spark, "n int, low int, high int", intervals),
        matches,
    )


def test_range_join_finds_every_match_once(points_and_ranges):
    points_df, ranges_df, matches = points_and_ranges
    assert_same_rows(
        ranges.range_join(points_df, ranges_df, BETWEEN_CONDITION).select("x", "n"),
        matches,
    )


@pytest.mark.parametrize("fanout", [2, 9])
def test_each_range_is_covered_exactly_by_few_blocks(points_and_ranges, fanout):
    points_df, ranges_df, matches = points_and_ranges
    point_blocks_df, range_blocks_df = ranges.assign_range_blocks(
        points_df, ranges_df, BETWEEN_CONDITION, fanout
    )
    assert_same_rows(
        point_blocks_df.join(range_blocks_df, "block").select("x", "n"), matches
    )
    assert max(Counter(row.n for row in range_blocks_df.collect()).values()) < 30


def test_asof_join_nearest_matches_across_time_buckets(spark, dice):
    probes, events = (
        [(key, at(m)) for key in "ab" for m in dice.sample(range(150), 40)]
        for _ in "pe"
    )
    tolerance = timedelta(minutes=2)
    expected = []
    for key, time in probes:
        candidates = [t for k, t in events if k == key and abs(t - time) <= tolerance]
        earlier = [t for t in candidates if t <= time]
        later = [t for t in candidates if t >= time]
        expected.append(
            (key, time, max(earlier, default=None), min(later, default=None))
        )
    input_dfs = (
        create_df(spark, "key string, t timestamp_ntz", rows)
        for rows in (probes, events)
    )
    result_df = asof_join_nearest(*input_dfs, ["key"], "t", tolerance).select(
        "key", "t", "earlier.t", "later.t"
    )
    assert_same_rows(result_df, expected)


def test_asof_join_backward_handles_dense_subsecond_events(spark, dice):
    probes = [
        ("a", at(milliseconds=100 * n)) for n in dice.sample(range(-900, 900), 300)
    ]
    events = [
        ("a", at(milliseconds=100 * dice.randrange(-900, 2000)), n) for n in range(300)
    ]
    tolerance = timedelta(seconds=2)
    expected = [
        (
            t,
            max(
                ((e, n) for _, e, n in events if t - tolerance <= e <= t),
                default=(None, None),
            )[1],
        )
        for _, t in probes
    ]
    schema = "key string, t timestamp_ntz"
    input_dfs = create_df(spark, schema, probes), create_df(
        spark, f"{schema}, n int", events
    )
    assert_same_rows(
        asof_join_backward(*input_dfs, ["key"], "t", tolerance).select(
            "t", "earlier.n"
        ),
        expected,
    )


def test_one_to_one_matches_agree_with_brute_force(spark, dice):
    rows = [
        ("a", at(seconds=n / 2), dice.random() < 0.5)
        for n in dice.sample(range(600), 200)
    ]
    tolerance = timedelta(seconds=1)
    left_times, right_times = (
        [t for _, t, is_left in rows if is_left == side] for side in (True, False)
    )
    pairs = [(a, b) for a in left_times for b in right_times if abs(a - b) <= tolerance]
    match_counts = Counter(time for pair in pairs for time in pair)
    events_df = create_df(spark, "key string, t timestamp_ntz, seeks boolean", rows)
    result_df = find_one_to_one_matches(
        events_df, F.col("seeks"), ["key"], "t", tolerance
    )
    assert_same_rows(
        result_df,
        [("a", a, b) for a, b in pairs if match_counts[a] == match_counts[b] == 1],
    )


def test_resolve_chains_follows_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = list(pairwise(range(301)))
    cyclic_edges = [*pairwise([*range(1000, 1040), 1020]), (2000, 2000)]
    result_df = graph.resolve_chains(
        create_df(spark, "node int, next int", chain_edges + cyclic_edges)
    )
    assert_same_rows(
        result_df,
        [(n, 300, 300 - n) for n, _ in chain_edges]
        + [(n, None, None) for n, _ in cyclic_edges],
    )


def test_connected_components_span_many_small_tasks(spark, dice):
    path_edges = list(pairwise(dice.sample(range(400), 400)))
    star_edges = [(1000, leaf) for leaf in range(950, 1050)]
    random_edges = [
        (dice.randrange(2000, 2200), dice.randrange(2000, 2200)) for _ in range(100)
    ]
    edges = path_edges + star_edges + random_edges
    nodes_by_component = defaultdict(list)
    result_df = graph.connected_components(
        create_df(spark, "a long, b long", edges), edges_per_task=80
    )
    for node, component in result_df.collect():
        nodes_by_component[component].append(node)
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(
    "edges", [[], [(1, 1), (2, 3), (3, 2), (2, 3), (3, 4), (5, 6)]]
)
def test_connected_components_handle_self_loops_and_duplicate_edges(spark, edges):
    nodes_by_component = defaultdict(list)
    result_df = graph.connected_components(
        create_df(spark, "a long, b long", edges), edges_per_task=2
    )
    for node, component in result_df.collect():
        nodes_by_component[component].append(node)
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("claims_per_task", [45, 10_000])
def test_batch_key_conflicts_are_resolved_in_order(spark, dice, claims_per_task):
    chained_rows = [(n, reading(1, minute)) for n in range(60) for minute in (n, n + 1)]
    hot_key_rows = [(n, reading(2)) for n in range(55, 90)]
    random_rows = [
        (n, reading(3, m)) for n in range(100, 140) for m in dice.sample(range(70), 2)
    ]
    large_batch_rows = [
        (n, reading(4, m)) for n in (139, 150, 160) for m in range(n - 139, n - 80)
    ]
    rows = [
        (batch, *row)
        for batch, row in chained_rows + hot_key_rows + random_rows + large_batch_rows
    ]
    incoming_df = create_df(
        spark, "reading_feed", [(0, batch, at(), *row) for batch, *row in rows]
    )
    existing_rows = [reading(1, 20)]
    outcomes_df = classify_batches(
        incoming_df, create_logs_df(spark, existing_rows), TABLE_RULES, claims_per_task
    )
    assert_same_rows(
        outcomes_df,
        brute_force.compute_batch_outcomes(rows, [row[:2] for row in existing_rows]),
    )


@pytest.mark.parametrize("parts, heavy", [(1, 0), (5, 0), (8, 700), (500, 0)])
def test_minimax_search_is_exact_at_coarse_resolution(spark, dice, parts, heavy):
    values = [n for n in range(300) for _ in range(dice.randint(1, 9))] + [120] * heavy
    result_df = balance.minimax_ranges(
        create_df(spark, "x int", zip(values)), "x", parts, resolution=6
    )
    assert_same_rows(result_df, brute_force.minimax_ranges(values, parts))


def test_measured_costs_ignore_outliers_and_invalid_timings(spark):
    timings = [("scan", 10, 5), ("scan", 20, 10), ("scan", 10, 9000), ("open", 2, 100)]
    timings += [("open", 0, 7), ("open", 1, -3), ("join", None, 4), ("write", 1, 1)]
    steps_df = create_df(
        spark, "read_costs", [(n, 0, *step) for n, step in enumerate(timings)]
    )
    assert DesignSearchConfig().with_measured_costs(steps_df) == DesignSearchConfig(
        cost_per_opened_piece=100
    )


def test_equal_size_ranges_skip_empty_fragments(spark):
    result_df = balance.compute_equal_size_ranges(
        create_df(spark, "x int", [(7,), (5,), (6,)]), ["x"], parts=16
    )
    assert_same_rows(result_df, [(6, 5, 5, 1), (11, 6, 6, 1), (16, 7, 7, 1)])


def test_approx_range_bounds_account_for_every_row_of_large_table(spark):
    num_rows = 400_000
    df = spark.range(num_rows).select(F.expr("if(id % 3 = 0, 50000, id div 4) AS x"))
    values = sorted(50_000 if n % 3 == 0 else n // 4 for n in range(num_rows))
    bounds_df = balance.approx_range_bounds(df, "x", parts=16)
    assert_same_rows(
        bounds_df, [(k, values[k * num_rows // 16 - 1]) for k in range(1, 16)]
    )


@pytest.mark.parametrize("size", [0, 30, sampling.MERGED_SAMPLE_LIMIT + 1, 9000])
def test_sample_exact_uses_same_hash_order_for_any_size(spark, size):
    sorted_ids = sorted(range(5000), key=lambda n: md5(f"3|{n}".encode()).hexdigest())
    sample_df = sampling.sample_exact(
        spark.range(5000, numPartitions=7), ["id"], size, seed=3
    )
    assert_same_rows(sample_df, zip(sorted_ids[:size]))
