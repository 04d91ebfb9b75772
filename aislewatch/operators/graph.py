"""Iterative graph algorithms using joins and aggregations. Checkpoints in the shared directory truncate lineage."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewatch.operators.skew import salted_join
from aislewatch.workspace import materialize, session_options

DAMPING = 0.85

# Power iterations per cycle. Each cycle runs as one Spark query, followed by a checkpoint and an extrapolation.
STEPS_PER_CYCLE = 8
MAX_CYCLES = 100

# A high-degree node's links are salted into buckets of about this size, and its score is replicated to each bucket.
LINKS_PER_PARTITION = 256

# Lets identical iterations reuse the same generated code.
_ITERATION_CONF = {"spark.sql.codegen.useIdInClassName": "false"}

_ITERATE_COLUMNS = tuple(f"x{step}" for step in range(STEPS_PER_CYCLE + 1))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct (``source``, ``target``, ``weight``) edges.

    Dangling nodes distribute their score across all nodes. This only rescales the solution of
    ``x = 1 + damping * inflow(x)``, so that simpler system is solved and then normalized to sum to 1, avoiding a
    global sum per iteration. It has converged once no ``x`` has a relative change above ``tolerance`` in an iteration.
    """
    links = materialize(_build_transition_links(nodes, edges, damping))
    scores = links.filter(F.col("share").isNull()).select(
        "node", "parts", F.lit(1.0).alias("x")
    )
    relative_change = F.abs(F.col("x") - F.col("x_before")) / F.greatest(
        "x", F.lit(1.0)
    )
    with session_options(nodes.sparkSession, _ITERATION_CONF):
        for _ in range(MAX_CYCLES):
            scores = _extrapolate(materialize(_run_power_iterations(scores, links)))
            max_change, total = scores.agg(F.max(relative_change), F.sum("x")).first()
            if total is None or max_change <= tolerance:
                return scores.select("node", (F.col("x") / F.lit(total)).alias("score"))
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_CYCLES} cycles"
    )


def _build_transition_links(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build ``node`` to ``target`` links with a damped transition weight (``share``) and a salt (``part``).

    Each node also gets a self-loop with a null ``share`` that stores its number of salt buckets (``parts``).
    """
    edges = materialize(edges.withColumnRenamed("source", "node"))
    num_salts = F.ceil(F.count("*") / LINKS_PER_PARTITION).alias("parts")
    outflow = edges.groupBy("node").agg(F.sum("weight").alias("outflow"), num_salts)
    transitions = salted_join(edges, outflow, "node", "target").select(
        "node",
        F.pmod(F.hash("target"), "parts").alias("part"),
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    self_loops = (
        nodes.select("node")
        .join(outflow.drop("outflow"), "node", "left")
        .fillna({"parts": 1})
    )
    return transitions.unionByName(
        self_loops.withColumns({"part": F.lit(0), "target": F.col("node")}),
        allowMissingColumns=True,
    )


def _run_power_iterations(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Run one cycle of power iterations, returning each node's initial value and every subsequent iterate.

    Earlier iterates propagate through the node's self-loop and shift by one column per iteration.
    """
    shifted_iterates = [
        F.expr(f"max(if(share IS NULL, {after}, NULL)) AS {before}")
        for before, after in pairwise(_ITERATE_COLUMNS)
    ]
    next_iterate = F.expr(
        f"1 + coalesce(sum(share * {_ITERATE_COLUMNS[-1]}), 0) AS {_ITERATE_COLUMNS[-1]}"
    )
    target = F.col("target").alias("node")
    num_salts = F.max("parts").alias("parts")
    salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    iterates = scores.selectExpr(
        "node", "parts", *[f"x AS {name}" for name in _ITERATE_COLUMNS]
    )
    for _ in range(STEPS_PER_CYCLE):
        contributions = links.join(
            iterates.select("node", salts, *_ITERATE_COLUMNS), ["node", "part"]
        )
        iterates = contributions.groupBy(target).agg(
            num_salts, *shifted_iterates, next_iterate
        )
    return iterates


def _extrapolate(iterates: DataFrame) -> DataFrame:
    """Return the minimum-residual combination of the iterates (``x_before``) and its next iterate (``x``).

    This is reduced rank extrapolation. It cancels slowly decaying errors, which more than halves the iteration count.
    """
    residuals = [
        f"({after} - {before})" for before, after in pairwise(_ITERATE_COLUMNS)
    ]
    inner_products = [
        f"coalesce(sum({a} * {b}), 0)"
        for a, b in combinations_with_replacement(residuals, 2)
    ]
    gram_upper = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    gram_upper[np.triu_indices(STEPS_PER_CYCLE)] = list(
        iterates.selectExpr(*inner_products).first()
    )
    weights = _solve_extrapolation_weights(gram_upper + np.triu(gram_upper, 1).T)

    def weighted_sum_sql(columns: Sequence[str]) -> str:
        return " + ".join(
            f"{weight:.17e} * {column}"
            for weight, column in zip(weights, columns, strict=True)
        )

    return iterates.selectExpr(
        "node",
        "parts",
        f"{weighted_sum_sql(_ITERATE_COLUMNS[:-1])} AS x_before",
        f"{weighted_sum_sql(_ITERATE_COLUMNS[1:])} AS x",
    )


def _solve_extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the combined residual norm, given the residuals' Gram matrix."""
    if not gram.diagonal().all():
        return np.eye(STEPS_PER_CYCLE)[gram.diagonal().argmin()]
    scale = 1 / np.sqrt(gram.diagonal())
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(STEPS_PER_CYCLE), scale
    )
    return weights / weights.sum()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component. Links connect ``a`` and ``b``.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a path graph converges in a logarithmic number of iterations.
    """
    edges = materialize(
        links.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood's minimum. Roots can be hot keys in the join."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = salted_join(edges, min_neighbours, "root", "node", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(child_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
