"""Jointly optimize key ranges and column groups for an observed read workload.

A *design* is a set of ranges with a grouping of the measures. All design costs are estimated in
one pass over the vehicles and the request bounds, without joining requests to fragments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piecework.functions.logic import explode_structs, make_struct
from piecework.layout import FRAGMENT_COL, Layout
from piecework.operators.balance import LAYOUT_NAME_COL, check_layouts
from piecework.operators.fragment import fragment_for_key
from piecework.operators.keyed import union_all
from piecework.operators.ordering import add_row_numbers, add_running_totals
from piecework.operators.ranges import compute_range_prefix_sums
from piecework.operators.reads import VIN_RANGE, needs_any_measure
from piecework.sources.scratch import materialize

CURRENT_LAYOUT_NAME = "in use"

_MIN_PRINTABLE_CHAR = " "

Grouping = Sequence[tuple[str, ...]]


@dataclass(frozen=True)
class DesignSearchConfig:
    """Search space and scoring weights. Costs are measured in values scanned."""

    fragment_counts: tuple[int, ...] = (4, 8, 16, 32, 64)
    cost_per_opened_piece: float = 2_000
    cost_per_joined_row: float = 4
    imbalance_weight: float = 0.5
    movement_weight: float = 0.25

    def with_measured_costs(self, steps: DataFrame) -> DesignSearchConfig:
        """Return a copy of this config with costs calibrated from the timed ``steps`` of real reads.

        Each step kind uses its median time per unit, which is robust to stalled steps. Steps
        without a positive time and count are ignored, and a cost with no measurements is unchanged.
        """
        valid_steps = steps.where(
            (F.col("unit_count") > 0) & (F.col("elapsed_micros") > 0)
        )
        rate = F.col("elapsed_micros") / F.col("unit_count")
        rates = (
            F.when(F.col("step_kind") == kind, rate)
            for kind in ("scan", "open", "join")
        )
        scan_cost, open_cost, join_cost = valid_steps.agg(
            *(F.percentile_approx(r, 0.5) for r in rates)
        ).first()
        costs = {"cost_per_opened_piece": open_cost, "cost_per_joined_row": join_cost}
        return replace(
            self,
            **{
                name: cost / scan_cost
                for name, cost in costs.items()
                if cost and scan_cost
            },
        )


def rank_designs(
    df: DataFrame,
    requests: DataFrame,
    proposals: DataFrame,
    current_layout: Layout,
    config: DesignSearchConfig = DesignSearchConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all designs ranked from best to worst, and the ranges of the layouts they reference.

    The candidates are the current ranges, the ``proposals`` that are disjoint and cover at least as
    many rows, and new ranges balanced by rows or by rows and reads. Each is evaluated with every
    column grouping. A design's ``score`` (lower is better) is a weighted sum of:

    - ``read_cost_ratio``: the cost of all requests, relative to the current design;
    - ``imbalance``: 1 minus the ratio of the mean fragment size to the largest;
    - ``moved_share``: the fraction of stored values that must move to another piece.
    """
    workload = materialize(_compute_vehicle_workload(df, requests, current_layout))
    candidates = union_all(
        [
            _get_current_ranges(workload, current_layout),
            _filter_valid_proposals(df, proposals, current_layout),
            _build_balanced_ranges(workload, current_layout, config.fragment_counts),
        ]
    )
    weights = {name: F.col(name) for name in workload.columns if name != "vin"}
    fragments = materialize(
        compute_range_prefix_sums(
            workload, materialize(candidates), VIN_RANGE, weights
        )[1]
    )
    designs = materialize(_estimate_design_costs(fragments, current_layout, config))
    is_current_grouping = F.col("column_groups") == _format_grouping(
        [group.columns for group in current_layout.groups]
    )
    current_cost = designs.where(
        (F.col(LAYOUT_NAME_COL) == CURRENT_LAYOUT_NAME) & is_current_grouping
    ).first()["read_cost"]
    cost_ratio = F.col("read_cost") / current_cost if current_cost else F.lit(1.0)
    score = (
        cost_ratio
        + config.imbalance_weight * F.col("imbalance")
        + config.movement_weight * F.col("moved_share")
    )
    scored_df = designs.withColumns(
        {"read_cost_ratio": cost_ratio, "score": score}
    ).drop("read_cost")
    ranked_df = add_row_numbers(
        scored_df, ["score", LAYOUT_NAME_COL, "column_groups"], "design_rank"
    )
    return ranked_df, fragments.select(*candidates.columns, "record_count")


def _compute_vehicle_workload(
    df: DataFrame, requests: DataFrame, current_layout: Layout
) -> DataFrame:
    """Count each VIN's rows by current fragment, and reads starting or ending at it by column set."""
    row_counts = df.groupBy("vin").agg(F.count("*").alias("record_count"))
    counts_by_fragment = {
        f"now_in_{index}": F.when(
            fragment_for_key(current_layout) == name, F.col("record_count")
        )
        for index, name in enumerate(current_layout.fragment_names)
    }
    valid_requests = requests.where(F.col(VIN_RANGE.low) <= F.col(VIN_RANGE.high))

    def count_reads(bound_col: str, event: str) -> DataFrame:
        counts = (
            F.count_if(needs_any_measure(current_layout, columns)).alias(
                _read_metric_column_name(event, columns, current_layout)
            )
            for columns in _list_column_subsets(current_layout.measures)
        )
        return valid_requests.groupBy(F.col(bound_col).alias("vin")).agg(*counts)

    read_starts = count_reads(VIN_RANGE.low, "opened")
    read_ends = count_reads(VIN_RANGE.high, "closed")
    events = union_all(
        [row_counts.withColumns(counts_by_fragment), read_starts, read_ends]
    )
    sums = (F.sum(name).alias(name) for name in events.columns if name != "vin")
    return events.groupBy("vin").agg(*sums).fillna(0)


def _get_current_ranges(workload: DataFrame, current_layout: Layout) -> DataFrame:
    ranges = (
        make_struct(
            layout_name=CURRENT_LAYOUT_NAME,
            fragment_name=r.name,
            vin_low=r.low,
            vin_high=r.high,
        )
        for r in current_layout.ranges
    )
    return workload.sparkSession.range(1, numPartitions=1).select(
        explode_structs(ranges)
    )


def _filter_valid_proposals(
    df: DataFrame, proposals: DataFrame, current_layout: Layout
) -> DataFrame:
    current_uncovered_count = df.where(
        fragment_for_key(current_layout).isNull()
    ).count()
    valid_layouts = check_layouts(df, proposals, VIN_RANGE).where(
        (F.greatest("inverted_count", "overlap_count") == 0)
        & (F.col("uncovered_rows") <= current_uncovered_count)
    )
    valid_proposals = proposals.join(valid_layouts, LAYOUT_NAME_COL, "left_semi")
    return valid_proposals.withColumn(
        LAYOUT_NAME_COL, F.concat(F.lit("proposed: "), LAYOUT_NAME_COL)
    )


def _build_balanced_ranges(
    workload: DataFrame, current_layout: Layout, fragment_counts: Sequence[int]
) -> DataFrame:
    row_count = F.col("record_count")
    read_count = F.col(
        _read_metric_column_name("opened", current_layout.measures, current_layout)
    )
    total_rows, total_reads = (
        total or 1
        for total in workload.agg(F.sum(row_count), F.sum(read_count)).first()
    )
    row_share = (F.col("_rows") - row_count / 2) / total_rows
    read_share = (F.col("_reads") - read_count / 2) / total_reads
    shares = {"rows": row_share, "rows and reads": (row_share + read_share) / 2}
    assignments = (
        make_struct(
            layout_name=f"{count} even by {basis}",
            fragment_name=F.format_string("F%03d", F.floor(share * count) + 1),
        )
        for basis, share in shares.items()
        for count in fragment_counts
    )
    # Keep the ranges contiguous so that new VINs cannot fall into a gap between them.
    window = Window.partitionBy(LAYOUT_NAME_COL).orderBy("_first")
    after_previous = F.concat(F.lag("_last").over(window), F.lit(_MIN_PRINTABLE_CHAR))
    low = F.coalesce(after_previous, F.lit(min(r.low for r in current_layout.ranges)))
    high = F.when(
        F.lead("_first").over(window).isNull(),
        max(r.high for r in current_layout.ranges),
    )
    return (
        add_running_totals(
            workload.select("vin", row_count, read_count),
            ["vin"],
            {"_rows": row_count, "_reads": read_count},
        )
        .where(row_count > 0)
        .select("vin", explode_structs(assignments))
        .groupBy(LAYOUT_NAME_COL, FRAGMENT_COL)
        .agg(F.min("vin").alias("_first"), F.max("vin").alias("_last"))
        .withColumn(VIN_RANGE.low, F.least("_first", low))
        .withColumn(VIN_RANGE.high, F.greatest("_last", high))
        .drop("_first", "_last")
    )


def _estimate_design_costs(
    fragments: DataFrame, current_layout: Layout, config: DesignSearchConfig
) -> DataFrame:
    size = F.col("record_count").cast("double")

    def count_overlapping_reads(columns: Sequence[str]) -> Column:
        opened_col, closed_col = (
            _read_metric_column_name(event, columns, current_layout)
            for event in ("opened", "closed")
        )
        return (
            F.col(f"{opened_col}_before")
            + F.col(opened_col)
            - F.col(f"{closed_col}_before")
        )

    def estimate_group_cost(columns: Sequence[str]) -> Column:
        cost_per_row = (
            len(current_layout.key) + len(columns) + config.cost_per_joined_row
        )
        cost_per_read = config.cost_per_opened_piece + size * cost_per_row
        return F.sum(count_overlapping_reads(columns) * cost_per_read).alias(
            _read_metric_column_name("cost", columns, current_layout)
        )

    # A new fragment can reuse the current fragment that supplies the most of its rows. If several
    # share that source, the one with the most rows from it reuses it, and those rows do not move.
    fragment_indices = range(len(current_layout.ranges))
    source_counts = F.array(*(f"now_in_{index}" for index in fragment_indices))
    main_source_index = F.array_position(source_counts, F.array_max(source_counts)) - 1
    unmoved_counts = (
        F.max(F.when(main_source_index == i, source_counts[i]).otherwise(0))
        for i in fragment_indices
    )
    # The first column group that a request reads incurs no join cost.
    first_group_discount = (
        count_overlapping_reads(current_layout.measures)
        * size
        * config.cost_per_joined_row
    )
    layout_metrics = fragments.groupBy(LAYOUT_NAME_COL).agg(
        F.count("*").alias("fragment_count"),
        F.coalesce(1 - F.try_divide(F.avg(size), F.max(size)), F.lit(0.0)).alias(
            "imbalance"
        ),
        F.coalesce(F.try_divide(sum(unmoved_counts), F.sum(size)), F.lit(1.0)).alias(
            "_staying"
        ),
        F.sum(first_group_discount).alias("_unjoined"),
        *map(estimate_group_cost, _list_column_subsets(current_layout.measures)),
    )
    designs = (
        make_struct(
            column_groups=_format_grouping(grouping),
            read_cost=sum(
                F.col(_read_metric_column_name("cost", g, current_layout))
                for g in grouping
            )
            - F.col("_unjoined"),
            moved_share=1
            - F.col("_staying") * _unmoved_column_fraction(grouping, current_layout),
        )
        for grouping in _iter_groupings(current_layout.measures)
    )
    return layout_metrics.select(
        LAYOUT_NAME_COL, "fragment_count", explode_structs(designs), "imbalance"
    )


def _read_metric_column_name(
    metric: str, columns: Sequence[str], current_layout: Layout
) -> str:
    """Return the column name of a read metric for the given set of measures."""
    return f"{metric}_{''.join(str(int(name in columns)) for name in current_layout.measures)}"


def _list_column_subsets(measures: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(len(measures))
        for subset in combinations(measures, size + 1)
    ]


def _iter_groupings(measures: Sequence[str]) -> Iterator[Grouping]:
    if not measures:
        yield []
        return
    first, *others = measures
    for subset in [(), *_list_column_subsets(others)]:
        for rest in _iter_groupings([name for name in others if name not in subset]):
            yield [(first, *subset), *rest]


def _format_grouping(grouping: Grouping) -> str:
    return " | ".join(sorted(",".join(sorted(group)) for group in grouping))


def _unmoved_column_fraction(grouping: Grouping, current_layout: Layout) -> float:
    """Return the fraction of measures left in place by the best one-to-one old-to-new group mapping."""
    assignments = permutations(
        [*grouping, *[()] * len(current_layout.groups)], len(current_layout.groups)
    )
    max_unmoved = max(
        sum(
            len(set(old.columns) & set(new))
            for old, new in zip(current_layout.groups, assignment)
        )
        for assignment in assignments
    )
    return max_unmoved / len(current_layout.measures)
