"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.operators.rows import join_skewed
from minutebars.session import materialize, register_module_by_value

register_module_by_value(__name__)

EDGES_PER_TASK = 500_000


def min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node in its component."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _find_local_leaders(links: pa.Table) -> pa.Table:
    """Map each node in an edge partition to the lowest-ranked node reachable within it."""
    endpoints = pa.concat_arrays(links["left"].chunks + links["right"].chunks)
    ranks = pa.concat_arrays(links["left_rank"].chunks + links["right_rank"].chunks)
    codes = endpoints.dictionary_encode().indices.to_numpy()
    first_idx = np.unique(codes, return_index=True)[1]
    rank_order = np.argsort(ranks.to_numpy()[first_idx])
    left, right = np.split(np.argsort(rank_order)[codes], 2)
    node_idx = first_idx[rank_order]
    leader_idx = node_idx[min_component_labels(left, right, len(node_idx))]
    return pa.table(
        {
            "node": endpoints.take(node_idx),
            "leader": endpoints.take(leader_idx),
            "rank": ranks.take(leader_idx),
        }
    )


def _elect_leaders(links: DataFrame, seed: int, num_partitions: int) -> DataFrame:
    """Rank nodes by a seeded hash and pick each node's lowest-ranked leader across partitions."""
    node_type = links.schema["left"].dataType.simpleString()
    ranks = {
        f"{side}_rank": F.xxhash64(F.lit(seed), side) for side in ("left", "right")
    }
    return (
        links.withColumns(
            {
                **ranks,
                "part": F.pmod(F.xxhash64("left", "right"), F.lit(num_partitions)),
            }
        )
        .groupBy("part")
        .applyInArrow(
            _find_local_leaders, f"node {node_type}, leader {node_type}, rank long"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("leader"))
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    lookup = leaders.select(
        F.col("node").alias(node_col), F.col("leader").alias("_leader")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def connected_components(
    nodes: DataFrame,
    links: DataFrame,
    node_col: str,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add a ``component`` label that two nodes share if and only if a path connects them.

    ``links`` is an edge list with columns ``left`` and ``right``. Uses randomized contraction (see
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), so even a long
    path needs only O(log n) iterations and the edge count never grows. A high-degree node's edges
    stay distributed across tasks: only one row per node and task is shuffled to choose its leader.
    """
    labelled = nodes.withColumn("component", F.col(node_col))
    for seed in count():
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        links = materialize(
            links.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
        )
        num_partitions = math.ceil(links.count() / links_per_task)
        if num_partitions > 0:
            leaders = materialize(_elect_leaders(links, seed, num_partitions))
            labelled = _replace_with_leaders(labelled, "component", leaders)
        # A single partition contains every edge, so contracting by its leaders would leave none.
        if num_partitions <= 1:
            break
        links = _replace_with_leaders(
            _replace_with_leaders(links, "left", leaders), "right", leaders
        )
    return labelled


def symbol_groups(
    symbols: DataFrame, links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add the minimum symbol and the size of each symbol's connected component."""
    members = materialize(
        connected_components(symbols, links, "symbol", links_per_task)
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return join_skewed(members, groups, ["component"]).drop("component")
