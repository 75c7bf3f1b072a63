"""Iterative graph algorithms on DataFrames.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a lost executor
to one iteration. Joins use ``SkewAwareLookup``, because a single node may account for a third of the edges.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.operators.joins import SkewAwareLookup, lookup_join
from moodring.workspace import Snapshot, materialize, snapshot


def _should_reset_size_estimate(iteration: int) -> bool:
    """Return whether to write this iteration as Parquet, which resets the plan's size estimate.

    A checkpoint inherits its plan's size estimate, and the number of digits in that estimate multiplies
    with every self-join until computing it stalls the planner.
    """
    return iteration % 4 == 3


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct ``(src, dst, weight)`` edges, starting from 1/N.

    Returns ``node``, ``rank``, ``weight_in`` and ``weight_out``. The rank of a dangling node (one with
    no outgoing edges) is distributed evenly across all nodes.

    Each rank is the inflow from incoming edges plus a uniform base rank that makes the ranks sum to 1.
    Nodes without incoming edges, usually the majority, always have the base rank. Their edges are
    pre-aggregated by destination once, so only the other edges are processed individually per iteration.
    """
    edges = materialize(edges)
    weight = F.col("weight")
    zero = F.lit(0).cast("long")
    endpoints = edges.select(
        F.stack(F.lit(2), "src", zero, weight, "dst", weight, zero).alias(
            "node", "in", "out"
        )
    )
    nodes = snapshot(
        endpoints.groupBy("node").agg(
            F.sum("in").alias("weight_in"), F.sum("out").alias("weight_out")
        )
    )
    out_edges = lookup_join(
        edges.withColumnRenamed("src", "node"), nodes, ["node"], "inner"
    )
    src_with_inflow = F.when(F.col("weight_in") > 0, F.col("node")).alias("node")
    transitions = out_edges.groupBy(src_with_inflow, "dst").agg(
        F.sum(weight / F.col("weight_out")).alias("share")
    )
    transition_lookup = SkewAwareLookup(materialize(transitions), ["node"])

    inflow = snapshot(
        nodes.rows.select("node", F.lit(0.0).alias("inflow")).limit(0),
        mass=F.sum("inflow"),
    )

    def current_rank():
        base_rank = (1 - (inflow.totals["mass"] or 0)) / max(nodes.n_rows, 1)
        return F.coalesce("inflow", F.lit(0.0)) + base_rank

    for _ in range(iterations):
        edges_by_dst = transition_lookup.join(inflow).groupBy(
            F.col("dst").alias("node")
        )
        next_inflow = edges_by_dst.agg(
            (damping * F.sum(current_rank() * F.col("share"))).alias("inflow")
        )
        inflow = snapshot(next_inflow, mass=F.sum("inflow"))
    ranked = lookup_join(nodes.rows, inflow, ["node"])
    return ranked.select(
        "node", current_rank().alias("rank"), "weight_in", "weight_out"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``(a, b)`` edges with its ``component``, the id of an arbitrary member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into whichever of
    itself and its neighbours has the lowest hash. The graph shrinks by a constant factor per iteration, so
    even a long chain takes a logarithmic number of iterations.
    """
    mappings = []
    remaining = snapshot(edges.select("a", "b"))
    for iteration in count():
        endpoints = remaining.rows.select(
            F.explode(F.array("a", "b")).alias("node"), "a", "b"
        )
        hashes = [
            F.struct(
                F.xxhash64(F.lit(iteration), side).alias("lot"), F.col(side).alias("id")
            )
            for side in "ab"
        ]
        mapping = snapshot(
            endpoints.groupBy("node").agg(F.min(F.least(*hashes)).id.alias("component"))
        )
        mappings.append(mapping.rows)
        contracted = remaining.rows
        for side in "ab":
            mapped = lookup_join(
                contracted.withColumnRenamed(side, "node"), mapping, ["node"], "inner"
            )
            contracted = mapped.withColumnRenamed("component", side).drop("node")
        cross_edges = contracted.filter(F.col("a") != F.col("b"))
        distinct_edges = cross_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
        remaining = snapshot(
            distinct_edges, columnar=_should_reset_size_estimate(iteration)
        )
        if remaining.n_rows == 0:
            break

    components = mappings.pop()
    for earlier_mapping in reversed(mappings):
        later_mapping = snapshot(components.toDF("component", "merged_into"))
        composed = lookup_join(earlier_mapping, later_mapping, ["component"])
        components = composed.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def propagate_labels(edges: DataFrame) -> DataFrame:
    """Run label propagation on undirected ``(a, b, weight)`` edges, returning ``(node, community, support)``.

    Each node starts in the community of its neighbour with the highest weighted degree, then repeatedly joins
    the community with the highest total edge weight. A self-loop with the weight of its strongest edge keeps
    two nodes from swapping labels indefinitely. Integer weights make the result deterministic.

    Runs until convergence. With symmetric weights, the labels always reach a fixed point or oscillate between two
    states (Poljak and Sůra, 1983). A repeated state checksum detects both cases.
    """
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "voter")
    adjacency = materialize(edges.select(both_directions, "weight"))
    nodes = snapshot(
        adjacency.groupBy("node").agg(
            F.sum("weight").alias("total"), F.max("weight").alias("strongest")
        )
    )
    self_loops = nodes.rows.select(
        "node", F.col("node").alias("voter"), F.col("strongest").alias("weight")
    )
    votes = SkewAwareLookup(adjacency.unionByName(self_loops), ["voter"])

    def relabel(candidates: DataFrame) -> Snapshot:
        best = candidates.groupBy("node").agg(
            F.max(F.struct("support", "community")).alias("best")
        )
        checksum = F.bit_xor(F.xxhash64("node", "community"))
        return snapshot(
            best.select("node", "best.community", "best.support"), checksum=checksum
        )

    state = relabel(
        votes.join(nodes.renamed("voter", "support", "strongest")).withColumnRenamed(
            "voter", "community"
        )
    )
    seen_checksums = set()
    while state.totals["checksum"] not in seen_checksums:
        seen_checksums.add(state.totals["checksum"])
        neighbour_labels = votes.join(
            state.renamed("voter", "community", "voter_support")
        )
        state = relabel(
            neighbour_labels.groupBy("node", "community").agg(
                F.sum("weight").alias("support")
            )
        )
    return state.rows


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root in a forest of ``(node, parent)`` edges, returning ``(node, root, depth)``.

    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    initial_state = edges.select("node", "parent", F.lit(1), F.lit(True))
    state = snapshot(initial_state.toDF("node", "root", "depth", "climbing"))
    for iteration in count():
        ancestors = state.renamed("root", "higher", "distance", "still_climbing")
        updated = lookup_join(state.rows, ancestors, ["root"]).select(
            "node",
            F.coalesce("higher", "root").alias("root"),
            (F.col("depth") + F.zeroifnull("distance")).alias("depth"),
            F.coalesce("still_climbing", F.lit(False)).alias("climbing"),
        )
        state = snapshot(
            updated,
            columnar=_should_reset_size_estimate(iteration),
            n_climbing=F.count_if("climbing"),
        )
        if state.totals["n_climbing"] == 0:
            return state.rows.drop("climbing")
