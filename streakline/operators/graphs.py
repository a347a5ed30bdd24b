"""Connected components and PageRank, using the same code path for graphs of any size.

Both are iterative and checkpoint intermediate results to the shared scratch directory. This
truncates query plans and limits recomputation after an executor failure to in-flight iterations.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from streakline.functions.columns import sum_or_zero
from streakline.operators.kernels import label_components
from streakline.storage.scratch import materialize, scratch_scope

EDGES_PER_BLOCK = 250_000

_MIN_HUB_DEGREE = 64
_ITERATIONS_PER_TABLE = 8
_SUM_COLUMNS = ("score", "passed_on", "change")


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the minimum node ID in its ``component``.

    Self-loops are ignored. Each iteration partitions the edges into blocks, at least one per core,
    and contracts each node into the lowest-hash node that any block connects it to. This shrinks
    any graph by a constant factor, so a long chain needs only O(log n) iterations (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020). A star graph with its hub
    in ``b`` needs one.
    """
    with scratch_scope(edges.sparkSession) as checkpoint:
        active_edges = checkpoint(
            _drop_self_loops(
                edges.select(edges.a.cast("bigint"), edges.b.cast("bigint"))
            )
        )
        num_edges, mappings = active_edges.count(), []
        while num_edges or not mappings:
            mapping = checkpoint(
                _find_local_components(
                    active_edges, num_edges, edges_per_block, seed=len(mappings)
                )
            )
            mappings.append(mapping)
            contracted = _drop_self_loops(
                replace_with_component(
                    replace_with_component(active_edges, "a", mapping), "b", mapping
                )
            )
            endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
            active_edges = checkpoint(contracted.select(*endpoints).distinct())
            num_edges = active_edges.count()
        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = replace_with_component(mapping, "component", labels)
        min_nodes = checkpoint(
            labels.groupBy("component").agg(F.min("node").alias("least"))
        )
        components = labels.join(min_nodes, "component").select(
            "node", F.col("least").alias("component")
        )
        return materialize(components)


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("a") != F.col("b"))


def _find_local_components(
    edges: DataFrame, num_edges: int, edges_per_block: int, seed: int
) -> DataFrame:
    """Find components per block, partitioning edges by ``b``, or by ``a`` if ``b`` is a hub.

    A hub has over a quarter of a block's edges, so the driver collects at most four per block.
    """
    num_blocks = (
        num_edges // edges_per_block
        + edges.sparkSession.sparkContext.defaultParallelism
    )
    is_hub = F.col("count") > max(num_edges / num_blocks / 4, _MIN_HUB_DEGREE)
    hubs = [row.b for row in edges.groupBy("b").count().where(is_hub).collect()]
    partition_key = F.when(F.col("b").isin(hubs), F.col("a")).otherwise(F.col("b"))
    local_labels = edges.groupBy(
        F.pmod(F.xxhash64(partition_key), num_blocks)
    ).applyInPandas(
        lambda block: label_components(block, hubs, seed),
        "node bigint, component bigint, priority double",
    )
    return local_labels.groupBy("node").agg(
        F.min_by("component", "priority").alias("component")
    )


def replace_with_component(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component ID, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = df.join(labels, column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``score``, ``weight_out`` and ``weight_in``.

    ``edges`` has one row per ``source`` and ``target`` with a positive ``weight``. Dangling nodes
    distribute their score uniformly across all nodes. The scores sum to 1, with a total error of
    at most ``tolerance``.

    Each iteration is one join and one aggregation. The uniformly distributed mass only affects
    the scale of the solution, so it is fixed at 1 and scores are rescaled at each checkpoint.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, not {damping}")
    with scratch_scope(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        nodes = checkpoint(_compute_node_weights(edges))
        transitions = checkpoint(_build_transition_edges(edges, nodes, damping))
        num_nodes = nodes.count()
        scores = nodes.select("node", F.lit(1 / (1 - damping)).alias("score"))
        total, error = 1.0, num_nodes
        while error > tolerance:
            for _ in range(_ITERATIONS_PER_TABLE):
                scores = _propagate_scores(scores, transitions)
            observation = Observation()
            checkpointed = checkpoint(
                scores.observe(
                    observation, *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
                )
            )
            score_sum, propagated_sum, l1_delta = map(observation.get.get, _SUM_COLUMNS)
            scale = num_nodes / (score_sum - propagated_sum)
            scores = checkpointed.select(
                "node", (F.col("score") * scale).alias("score")
            )
            total, error = score_sum * scale, 2 * l1_delta / score_sum / (1 - damping)
        return materialize(
            scores.withColumn("score", F.col("score") / total).join(nodes, "node")
        )


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    outgoing = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("sent")
    )
    incoming = edges.select(
        F.col("target").alias("node"), F.col("weight").alias("received")
    )
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            sum_or_zero("sent").alias("weight_out"),
            sum_or_zero("received").alias("weight_in"),
        )
    )


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition probability (``share``) from each ``node`` to a ``target``.

    Each node also gets a self-loop that contributes no score. It retains the node in every
    iteration and carries ``outflow``, the sum of the node's shares.
    """
    transitions = edges.join(nodes, F.col("source") == F.col("node")).select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    outflow = F.when(F.col("weight_out") > 0, damping).otherwise(0.0).alias("outflow")
    self_loops = nodes.select("node", F.col("node").alias("target"), outflow)
    return transitions.unionByName(self_loops, allowMissingColumns=True).hint(
        "rebalance", "node"
    )


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute each node's next ``score``, absolute ``change`` and outgoing mass (``passed_on``)."""
    score = 1 + sum_or_zero(F.col("share") * F.col("score"))
    previous_score = F.max(F.when(F.isnotnull("outflow"), F.col("score")))
    contributions = scores.join(transitions, "node").groupBy(
        F.col("target").alias("node")
    )
    return contributions.agg(
        F.abs(score - previous_score).alias("change"),
        (score * F.max("outflow")).alias("passed_on"),
        score.alias("score"),
    )
