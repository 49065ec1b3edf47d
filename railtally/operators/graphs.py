"""Connected components, shortest paths and PageRank over a DataFrame of `src`, `dst` edges.

Each algorithm iterates a join and an aggregation until convergence, regardless of graph size.
Messages to high-degree nodes are combined before the shuffle, and adaptive query execution splits
skewed join partitions. Every pass is materialized to shared storage. Shortest paths and PageRank
run several steps per pass, reusing a single exchange of the edges.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.scratch import ScratchSpace, materialize

STEPS_PER_PASS = 8

# Random-walk mass at each node at the start of a pass and after each step.
_WALKER_COLUMNS = [f"walkers_{step}" for step in range(STEPS_PER_PASS + 1)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` and its `component`, identified by the component's smallest node.

    Uses the large-star and small-star operations from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten long chains geometrically.
    """
    state = ScratchSpace()
    current_edges = state.table(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        with ScratchSpace() as scratch:
            current_edges = state.supersede(
                _small_star(_large_star(current_edges, scratch), scratch)
            )
    members = current_edges.select(
        F.col("src").alias("node"), F.col("dst").alias("component")
    )
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources`, its minimum `cost`, and the fewest `hops` at that cost.

    `edges` must be distinct and directed, with a non-negative integer `weight`. They are re-read on
    every pass, so they should be materialized. `sources` has a single column, `node`. Each pass
    expands only the frontier: the nodes whose path improved in the last step.
    """
    state = ScratchSpace()
    best_paths = sources.select(
        "node", _path_struct(F.lit(0).cast("long"), F.lit(0), is_new=True)
    )
    while True:
        candidates = best_paths.filter("route.is_new")
        for _ in range(STEPS_PER_PASS):
            candidates = _relax_edges(candidates, edges)
        known_paths = best_paths.select(
            "node", _path_struct(F.col("route.cost"), F.col("route.hops"), is_new=False)
        )
        best_paths = state.supersede(
            _select_best_paths(known_paths.unionByName(candidates))
        )
        if best_paths.filter("route.is_new").isEmpty():
            return best_paths.select("node", "route.cost", "route.hops")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each `node` and its PageRank `score`, given distinct directed edges with a positive `weight`.

    A random walk starts at every node and terminates with probability `1 - damping` at each step,
    or at a dangling node. A node's score is its fraction of all visits, so scores sum to 1.
    Iteration stops when the residual walk mass is at most `tolerance` times the total visits.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    with ScratchSpace() as scratch, ScratchSpace() as state:
        transitions = scratch.table(
            _build_transitions(scratch.table(edges), damping, scratch)
        )
        nodes = transitions.filter("is_tally").select(
            "src", F.lit(0.0).alias("visits"), F.lit(1.0).alias(_WALKER_COLUMNS[0])
        )
        while True:
            for step_cols in pairwise(_WALKER_COLUMNS):
                nodes = _random_walk_step(nodes, transitions, *step_cols)
            nodes, residual, total_visits = _accumulate_visits(state.supersede(nodes))
            if residual <= tolerance * total_visits:
                score = F.try_divide("visits", F.lit(total_visits))
                return materialize(
                    nodes.select(F.col("src").alias("node"), score.alias("score"))
                )


def _random_walk_step(
    nodes: DataFrame, transitions: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Propagate the walk mass in `input_col` by one step and add the result as `output_col`."""
    passthrough_cols = (
        F.sum(F.when(F.col("is_tally"), F.col(name))).alias(name)
        for name in nodes.columns[1:]
    )
    incoming_mass = F.sum(F.col(input_col) * F.col("chance")).alias(output_col)
    return (
        nodes.join(transitions, "src")
        .groupBy(F.col("dst").alias("src"))
        .agg(*passthrough_cols, incoming_mass)
    )


def _accumulate_visits(nodes: DataFrame) -> tuple[DataFrame, float, float]:
    """Add a pass's steps to the visit counts. Return the nodes, the residual's L1 norm, and the total visits.

    Steps can be weighted arbitrarily as long as the residual is adjusted to match. Unit weights always
    reduce the residual. Least-squares weights, as in GMRES, usually reduce it much further.
    """
    deltas = [f"({before} - {after})" for before, after in pairwise(_WALKER_COLUMNS)]

    def sum_exprs(exprs: list[str]) -> np.ndarray:
        return np.array(
            nodes.selectExpr(*(f"coalesce(sum({expr}), 0D)" for expr in exprs)).first()
        )

    def build_update(weights: np.ndarray) -> tuple[str, str]:
        added, removed = (
            " + ".join(map("{:.17e} * {}".format, weights, terms))
            for terms in (_WALKER_COLUMNS, deltas)
        )
        return f"visits + {added}", f"{_WALKER_COLUMNS[0]} - ({removed})"

    products = sum_exprs(
        [
            f"{left} * {right}"
            for left in deltas
            for right in (*deltas, _WALKER_COLUMNS[0])
        ]
    )
    products = products.reshape(len(deltas), -1)
    updates = [
        build_update(np.ones(len(deltas))),
        build_update(np.linalg.lstsq(products[:, :-1], products[:, -1], 1e-12)[0]),
    ]
    totals = sum_exprs(
        [expr for visits, residual in updates for expr in (f"abs({residual})", visits)]
    ).reshape(-1, 2)
    visits, residual = updates[best := totals[:, 0].argmin()]
    return (
        nodes.selectExpr(
            "src", f"{visits} AS visits", f"{residual} AS {_WALKER_COLUMNS[0]}"
        ),
        *totals[best].tolist(),
    )


def _build_transitions(
    edges: DataFrame, damping: float, scratch: ScratchSpace
) -> DataFrame:
    """Return edges with their transition probability (`chance`), plus self-loops that carry node state forward.

    The self-loops let each step reference the previous one only once, so a pass's query plan grows linearly.
    """
    out_weights = scratch.table(
        edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    )
    probability = damping * F.col("weight") / F.col("leaving")
    transitions = edges.join(out_weights, "src").select(
        "src", "dst", probability.alias("chance")
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    self_loops = nodes.withColumns(
        {"dst": F.col("src"), "chance": F.lit(0.0), "is_tally": F.lit(True)}
    )
    return transitions.withColumn("is_tally", F.lit(False)).unionByName(self_loops)


def _path_struct(cost: Column, hops: Column, is_new: bool) -> Column:
    """Build a path struct ordered by cost, then hops. Ties go to the known path, which is not expanded again."""
    return F.struct(
        cost.alias("cost"), hops.alias("hops"), F.lit(is_new).alias("is_new")
    ).alias("route")


def _select_best_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("route").alias("route"))


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend new paths by one edge and keep the best existing or extended path for each node."""
    cost = F.col("route.cost")
    hops = F.col("route.hops")
    existing = F.struct("node", _path_struct(cost, hops, is_new=False))
    extended = F.struct(
        F.col("dst").alias("node"),
        _path_struct(cost + F.col("weight"), hops + 1, is_new=True),
    )
    joined = paths.join(
        edges, (F.col("node") == F.col("src")) & F.col("route.is_new"), "left"
    )
    return _select_best_paths(
        joined.select(F.inline(F.array(existing, extended))).filter(
            F.col("node").isNotNull()
        )
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
        )
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    return scratch.table(edges.groupBy("src").agg(F.min("dst").alias("lowest")))


def _large_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Redirect each edge to its destination's smallest neighbour, if that is smaller than the destination."""
    min_neighbours = _find_min_neighbours(edges, scratch).withColumnRenamed(
        "src", "dst"
    )
    return edges.join(min_neighbours, "dst", "left").select(
        "src", F.least("dst", "lowest").alias("dst")
    )


def _small_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_src = F.when(F.col("dst") == F.col("lowest"), F.col("src")).otherwise(
        F.col("dst")
    )
    joined = edges.join(_find_min_neighbours(edges, scratch), "src")
    return joined.select(new_src.alias("src"), F.col("lowest").alias("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as `src` has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
