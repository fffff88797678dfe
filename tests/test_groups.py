"""Test connected components of symbols on graph topologies that are hard to parallelize."""

from __future__ import annotations

from datetime import date
from itertools import pairwise
from random import Random

import pytest

from minutebars.operators.comovement import comovement_groups, build_remaining_tiles
from minutebars.operators.graph import symbol_groups
from minutebars.plans import sql
from minutebars.plans.inputs import read_returns
from minutebars.sources.landed import read_table
from tests.builders import make_df, collect_sorted_tuples
from tests.compare import assert_matches_sql

NODES = [f"S{number:03d}" for number in range(300)]
GRAPHS = {
    "chain": list(pairwise(NODES[5:])),
    "hub": [(NODES[-1], node) for node in NODES[100:]],
    "scattered": [tuple(Random(seed).choices(NODES, k=2)) for seed in range(200)] * 2,
    "unlinked": [],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_set_union_reference(spark, shape):
    component_by_node = {node: {node} for node in NODES}
    for left, right in GRAPHS[shape]:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)

    symbols = make_df(spark, [(node,) for node in NODES], "symbol string")
    edges = make_df(spark, GRAPHS[shape], "left string, right string")
    # Use few edges per task so that no single task can resolve a component on its own.
    groups = collect_sorted_tuples(symbol_groups(symbols, edges, links_per_task=7))
    assert groups == [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def test_partitioning_industry_into_blocks_preserves_connectivity(
    spark, large_market_dir
):
    returns = read_returns(spark, large_market_dir)
    companies = read_table(spark, large_market_dir, "stock_info")
    groups = comovement_groups(returns, companies, block_symbols=3)
    assert_matches_sql(groups, sql.get_job_sql("comovement_groups"), large_market_dir)


def test_block_pairs_within_same_component_are_pruned(spark):
    rows = [
        (node, "mining", [0], "large" if index >= 2 else node)
        for index, node in enumerate(NODES)
    ]
    components = make_df(
        spark,
        rows,
        "symbol string, industry string, series array<int>, component string",
    )
    tiles = collect_sorted_tuples(
        build_remaining_tiles(components, block_symbols=30)
        .select("lower", "upper")
        .distinct()
    )
    assert tiles == [(0, block) for block in range(11)]


def test_identical_series_are_grouped_unless_constant(spark):
    slopes = {"A": 0.01, "B": 0.01, "C": 0.01, "D": -0.01, "E": 0.0, "F": 0.0}
    trade_dates = [date(2024, 1, day) for day in range(1, 21)]
    rows = [
        (symbol, trade_date, 0.1 + slope * trade_date.day)
        for symbol, slope in slopes.items()
        for trade_date in trade_dates
    ]
    returns = make_df(
        spark, rows, "symbol string, trade_date date, daily_return double"
    )
    companies = make_df(
        spark,
        [(symbol, "mining") for symbol in slopes],
        "symbol string, industry string",
    )
    groups = collect_sorted_tuples(
        comovement_groups(returns, companies), "symbol", "group_symbol"
    )
    assert "".join(group_symbol for _, group_symbol in groups) == "AAADEF"
