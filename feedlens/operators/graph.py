"""Graph analytics on the entity co-occurrence graph.

Nodes are entities, (entity_type, entity_name) structs, whose order is code point
order on type then name. Both algorithms iterate joins and aggregations over edge
and node tables; each round's state is checkpointed, so lineage stays one round long.
The node set is bounded by the dictionary, the edge set by its square.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import MAX_BROADCAST_ROWS, broadcast_when


def _node(side: str) -> Column:
    return F.struct(F.col(f"type_{side}").alias("entity_type"), F.col(f"name_{side}").alias("entity_name"))


def _both_directions(pairs: DataFrame, *extra: str) -> DataFrame:
    ab = pairs.select(_node("a").alias("src"), _node("b").alias("dst"), *extra)
    ba = pairs.select(_node("b").alias("src"), _node("a").alias("dst"), *extra)
    return ab.unionByName(ba)


def _identity(df: DataFrame) -> DataFrame:
    return df.cache()


def component_labels(edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = _identity) -> DataFrame:
    """The least node reachable from each node of an undirected graph: node, component.

    ``edges`` has columns src and dst of one orderable type; direction, repeats and
    loops do not matter, nulls are dropped. Every node named by an edge is returned once.

    Alternates two steps until nothing changes: each node hands its least neighbour to
    its larger neighbours, then to its smaller ones. Edges thus turn into stars around
    the least nodes in a logarithmic number of rounds, whatever the diameter. A node
    with very many edges is aggregated before the shuffle, and the join back is an
    ordinary shuffle join, which adaptive execution splits when a key is hot.
    """
    spread = materialize(edges.filter("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst"))
    nodes = spread.select(F.col("src").alias("node")).union(spread.select("dst")).distinct()
    links = materialize(
        spread.filter("src != dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )

    # A fingerprint of the edge set: unchanged means every edge points at its root.
    def fingerprint(df: DataFrame) -> tuple:
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.hash("dst", "src"))).first()

    state = fingerprint(links)
    while True:
        both = links.union(links.select("dst", "src"))
        least = both.groupBy("src").agg(F.min("dst").alias("low"))
        larger = (
            both.join(least, "src")
            .filter("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
            .distinct()
        )
        least = larger.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = larger.join(least, "src").select(
            F.explode(F.array(F.struct("src", "low"), F.struct(F.col("dst").alias("src"), "low"))).alias("e")
        )
        links = materialize(
            smaller.select(F.col("e.src").alias("src"), F.col("e.low").alias("dst")).filter("src != dst").distinct()
        )
        now = fingerprint(links)
        if now == state:
            break
        state = now
    return nodes.join(links, nodes["node"] == links["src"], "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )


def connected_components(
    pairs: DataFrame,
    min_posts: int = 5,
    materialize: Callable[[DataFrame], DataFrame] = _identity,
) -> DataFrame:
    """Entities with at least one edge (posts >= ``min_posts``) and their component.

    The component id is its least member. Columns: entity_type, entity_name,
    component_type, component_name, component_size.
    """
    edges = pairs.filter(F.col("posts") >= min_posts).select(_node("a").alias("src"), _node("b").alias("dst"))
    labels = materialize(component_labels(edges, materialize))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node.entity_type").alias("entity_type"),
        F.col("node.entity_name").alias("entity_name"),
        F.col("component.entity_type").alias("component_type"),
        F.col("component.entity_name").alias("component_name"),
        "component_size",
    )


def pagerank(
    pairs: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    materialize: Callable[[DataFrame], DataFrame] = _identity,
    max_rounds: int = 1_000,
    rounds_per_checkpoint: int = 5,
) -> DataFrame:
    """Stationary PageRank on the weighted, undirected co-occurrence graph.

    score(v) = (1 - d)/N + d * sum over neighbours u of score(u) * w(u, v) / W(u).
    Iteration starts from each node's share of the total edge weight - the walk's
    stationary vector without teleporting, which is close to the fixed point - and
    stops when the largest relative change of a score in one round falls below
    ``tolerance`` (and raises when ``max_rounds`` do not reach it); the remaining error is then about tolerance * d / (1 - d). Rounds
    are planned ``rounds_per_checkpoint`` at a time and checkpointed together, so job
    overhead is paid once per group. Every node has an edge, so no rank mass is lost
    and the scores sum to 1. Columns: entity_type, entity_name, score.
    """
    edges = _both_directions(pairs, "posts")
    # Nodes get integer ids once (on the checkpointed node table, so ids are stable);
    # every round then hashes and joins fixed-width keys.
    nodes = materialize(
        edges.groupBy("src").agg(F.sum("posts").alias("w_out")).withColumn("id", F.monotonically_increasing_id())
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(
            F.col("src.entity_type").alias("entity_type"),
            F.col("src.entity_name").alias("entity_name"),
            F.lit(None).cast("double").alias("score"),
        )
    small = n <= MAX_BROADCAST_ROWS
    ids = broadcast_when(nodes.select("src", "id", "w_out"), small)
    transitions = materialize(
        edges.join(ids, "src")
        .join(ids.select(F.col("src").alias("dst"), F.col("id").alias("dst_id")), "dst")
        .select(F.col("id").alias("src_id"), "dst_id", (F.col("posts") / F.col("w_out")).alias("p"))
    )
    total = nodes.select(F.sum("w_out")).scalar()
    base = (1.0 - damping) / n
    ranks = materialize(nodes.select(F.col("id").alias("node"), (F.col("w_out") / total).alias("score")))

    # The rank vector has one row per node; when the counted nodes are few it is
    # broadcast, so the transition table stays where it is every round.
    def step(ranks: DataFrame) -> DataFrame:
        vector = broadcast_when(ranks, small)
        flow = (
            transitions.join(vector, transitions["src_id"] == vector["node"])
            .groupBy("dst_id")
            .agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
        )
        new_score = F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
        return ranks.join(flow, ranks["node"] == flow["dst_id"], "left").select(
            "node",
            new_score.alias("score"),
            (F.abs(new_score - F.col("score")) / new_score).alias("change"),
        )

    change = None
    for _ in range(0, max_rounds, rounds_per_checkpoint):
        current = ranks
        for _ in range(rounds_per_checkpoint):
            current = step(current.select("node", "score"))
        updated = materialize(current)
        change = updated.agg(F.max("change")).first()[0]
        ranks = updated.select("node", "score")
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {max_rounds} rounds")
    named = ranks.join(broadcast_when(nodes.select("src", F.col("id").alias("node")), small), "node")
    return named.select(
        F.col("src.entity_type").alias("entity_type"), F.col("src.entity_name").alias("entity_name"), "score"
    )
