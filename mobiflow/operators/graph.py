"""Graph algorithms over flow networks, as iterated DataFrame joins.

Nodes are block groups, so the vertex table is bounded by census geography
(about a quarter of a million codes nationally) and is broadcast after a row
check, while the edge table, which grows with the data, is only ever
scanned.  Each iteration ends with its rows stored in the shared checkpoint
folder, which cuts the lineage so a lost executor recomputes one iteration,
not all of them.  The only values brought to the driver are
scalars (a change measure per check, a node count, a total).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.operators.joins import BROADCAST_ROW_LIMIT
from mobiflow.session import scratch_path


def _vertex_side(n_nodes: int):
    """Broadcast the per-node table when the node count allows it.

    The node count is fixed for a run, so the decision is made once.
    """
    if n_nodes <= BROADCAST_ROW_LIMIT:
        return F.broadcast
    return lambda df: df


def _stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read back, so that a round's plan starts afresh.

    A checkpoint keeps what Spark has inferred about its plan.  With rounds that
    join the last round's rows more than once, planning after checkpoints was seen
    to take longer each time, until it took longer than the work.
    """
    path = scratch_path(df.sparkSession, "graph-round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling-mass spreading.

    ``edges`` has ``src, dst, weight``.  Returns ``node, score`` with scores
    summing to 1.  When dangling mass is spread like the teleport (both
    uniform) the scores are the normalised solution of
    ``y = (1 - d) / N + d P^T y`` with dangling rows of ``P`` left empty, so
    the iteration needs no per-step scalar from the driver: several steps are
    chained per job, then checkpointed and tested for convergence.  Each step
    shrinks the error by ``damping``, which must be below 1, so the iteration
    always ends.  An edge without weight passes nothing on.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = (
        edges.groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
        .join(out_w, "src")
        .select("src", "dst", F.try_divide("weight", "out_w").alias("p"))
        .where("p > 0")
        .checkpoint()
    )
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    side = _vertex_side(n)
    teleport = (1.0 - damping) / n
    y = nodes.select("node", F.lit(1.0 / n).alias("y")).checkpoint()
    while True:
        prev = y
        for _ in range(check_every):
            small = side(y.select(F.col("node").alias("src"), F.col("y").alias("r")))
            contrib = norm.join(small, "src").select(
                F.col("dst").alias("node"), (F.col("p") * F.col("r") * damping).alias("c")
            )
            y = (
                nodes.select("node", F.lit(teleport).alias("c"))
                .unionByName(contrib)
                .groupBy("node")
                .agg(F.sum("c").alias("y"))
            )
        y = y.checkpoint()
        delta = (
            y.join(prev.withColumnRenamed("y", "old"), "node")
            .agg(F.sum(F.abs(F.col("y") - F.col("old"))))
            .first()[0]
        )
        if delta < tol:
            break
    total = y.agg(F.sum("y")).first()[0]
    return y.select("node", (F.col("y") / F.lit(total)).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    ``edges`` has ``src, dst``.  Two steps alternate until the edges no longer
    change.  First every node links its larger neighbours to the smallest node
    it knows; then it links its smaller neighbours, itself included, the same
    way.  Both keep the components as they are, never add edges, and halve the
    depth of a chain, so long chains need few rounds.  At the end each edge
    joins a node to its component's smallest node.  A hot node's edges may be
    split over tasks, since only its minimum is aggregated.  Returns
    ``node, component, size``; an edge from a node to itself names a node.
    """
    links = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    nodes = _nodes(edges)
    links = links.where("hi > lo").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        links = (
            both.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("hi"), F.col("root").alias("lo"))
            .distinct()
        )
        least = links.groupBy("hi").agg(F.min("lo").alias("root"))
        links = (
            links.join(least, "hi")
            .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("root").alias("lo"))
            .where("hi > lo")
            .distinct()
        )
        links = _stored(links)
    labels = nodes.join(links.withColumnRenamed("hi", "node"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def _numbered(nodes: DataFrame) -> DataFrame:
    """Nodes with an ``id`` in their own order, so that comparing ids compares nodes, and a hash parity ``half``."""
    return nodes.orderBy("node").select(
        "node", F.monotonically_increasing_id().alias("id"), (F.abs(F.hash("node")) % 2).alias("half")
    )


def _count_votes(pairs: DataFrame, labels: DataFrame, side) -> DataFrame:
    """Per node: its label, the label with most weight around it, and its weight in all and inside its community.

    ``pairs`` lie by ``dst``, so votes are counted where they are and only labels move.
    """
    near = side(labels.select(F.col("id").alias("src"), F.col("label").alias("vote")))
    own = side(labels.select(F.col("id").alias("dst"), "label", "half"))
    votes = pairs.join(near, "src").groupBy("dst", "vote").agg(F.sum("w").alias("votes"))
    return votes.join(own, "dst").groupBy(F.col("dst").alias("id"), "label", "half").agg(
        F.min(F.struct((-F.col("votes")).alias("rank"), "vote"))["vote"].alias("winner"),
        F.sum("votes").alias("volume"),
        F.sum(F.when(F.col("vote") == F.col("label"), F.col("votes")).otherwise(0.0)).alias("inside"),
    )


def label_propagation(edges: DataFrame, patience: int = 6, min_gain: float = 1e-4) -> DataFrame:
    """Weighted label propagation communities on an undirected graph.

    Each round a node may adopt the label carrying the largest total edge
    weight among its neighbours, its self-loop counting for its own label;
    ties go to the smaller label.  Only half of the nodes, chosen by a hash
    parity that alternates between rounds, may change in a round, which
    stops the two-colour oscillation of fully synchronous updates.  Rounds
    stop after two consecutive rounds without change, or when ``patience``
    rounds have not raised the best modularity by ``min_gain``; the labels of
    the best round are returned as ``node, community, size``, with the share of
    each node's edge weight that stays in its community as ``internal_share``.

    ``edges`` are computed once.  Rounds work on numbers instead of names, and
    on edges that are laid out by node once: a round reads them a single time,
    which counts the votes and measures the labels that the round began with.
    """
    undirected = (
        edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "weight")
        .groupBy("src", "dst")
        .agg(F.sum("weight").cast("double").alias("w"))
        .checkpoint()
    )
    nodes = _numbered(_nodes(undirected)).checkpoint()
    side = _vertex_side(nodes.count())
    a, b = (side(nodes.select(F.col("node").alias(end), F.col("id").alias(name))) for end, name in (("src", "a"), ("dst", "b")))
    ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    pairs = (
        undirected.join(a, "src").join(b, "dst")
        .select(F.explode(F.array_distinct(ends)).alias("ends"), "w")
        .select("ends.*", "w")
        .repartition("dst")
        .persist()
    )
    pairs.count()
    labels = nodes.select("id", F.col("id").alias("label"), "half")
    best, best_round, moved = float("-inf"), None, True
    step = quiet = stale = 0
    while quiet < 2 and stale < patience:
        counted = _stored(_count_votes(pairs, labels, side))
        adopted = F.when(F.col("half") == step % 2, F.col("winner")).otherwise(F.col("label"))
        per = counted.groupBy("label").agg(
            F.sum("volume").alias("all"), F.sum("inside").alias("inside"), F.count_if(adopted != F.col("label")).alias("moved")
        )
        total, inside, squares, moves = per.agg(F.sum("all"), F.sum("inside"), F.sum(F.col("all") * F.col("all")), F.sum("moved")).first()
        if moved:
            # Modularity: the share of weight inside communities above what chance would give.
            reached = inside / total - squares / total**2 if total else 0.0
            stale = 0 if reached >= best + min_gain else stale + 1
            if stale == 0:
                best, best_round = reached, counted
        moved = bool(moves)
        quiet = 0 if moved else quiet + 1
        labels = counted.select("id", adopted.alias("label"), "half")
        step += 1
    pairs.unpersist()
    sizes = best_round.groupBy("label").agg(F.count("*").alias("size"))
    names = nodes.select("node", "id")
    return (
        best_round.join(sizes, "label")
        .join(names, "id")
        .join(names.select(F.col("node").alias("community"), F.col("id").alias("label")), "label")
        .select("node", "community", "size", F.try_divide("inside", "volume").alias("internal_share"))
    )
