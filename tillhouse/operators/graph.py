"""Iterative algorithms on an undirected graph, given as an edge list with columns `node_a` and `node_b`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import (
    broadcast_if_small,
    checkpoint_with_size,
    lookup_join,
)
from tillhouse.storage import Storage
from tillhouse.workspace import checkpointed, get_shared_folder, unique_name

ITERATIONS_PER_CHECKPOINT = 5


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as `node` and `neighbour`, preserving its other columns."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in (("node_a", "node_b"), ("node_b", "node_a"))
    ]
    return edges.select(inline(array(*directions)), "*").drop("node_a", "node_b")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the lowest-hash
    node among itself and its neighbours, and self-loops are dropped. Each iteration shrinks the graph by a constant
    factor on average, so even a long chain takes only a logarithmic number of iterations.

    Iterations are written to Parquet so that Spark estimates sizes from the files. A checkpoint would retain the
    joins' size estimate, a product whose digit count triples every iteration, until planning dominates the runtime.
    """
    spark = edges.sparkSession
    storage = Storage(spark, get_shared_folder(spark))
    labelled = nodes.select("node", col("node").alias("component"))
    with storage.staging() as staging_dir:

        def materialise(df: DataFrame) -> DataFrame:
            url = storage.url(f"{staging_dir}/{unique_name('pass')}")
            df.write.parquet(url)
            return spark.read.schema(df.schema).parquet(url)

        groups = _contract_graph(edges, materialise)
        return (
            labelled
            if groups is None
            else _relabel_nodes(labelled, "component", checkpointed(groups))
        )


def _contract_graph(
    edges: DataFrame, materialise: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Return the final `group` of each `node` in `edges` after contraction, or None if there are no edges."""
    mappings = []
    edges = materialise(edges.select("node_a", "node_b"))
    while not edges.isEmpty():
        mappings.append(materialise(_assign_min_hash_groups(edges, seed=len(mappings))))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node_a", mappings[-1]), "node_b", mappings[-1]
        )
        edges = materialise(
            relabelled.filter(col("node_a") != col("node_b"))
            .select(
                least("node_a", "node_b").alias("node_a"),
                greatest("node_a", "node_b").alias("node_b"),
            )
            .distinct()
        )

    # Later iterations cover fewer nodes, so compose the mappings in reverse order.
    composed = None
    for step, mapping in enumerate(reversed(mappings), start=1):
        composed = (
            mapping if composed is None else _relabel_nodes(mapping, "group", composed)
        )
        if step % ITERATIONS_PER_CHECKPOINT == 0:
            composed = materialise(composed)
    return composed


def _assign_min_hash_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's `group` to the node with the lowest seeded hash among itself and its neighbours."""

    def hash_node(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("hash"), col(col_name).alias("id")
        )

    min_hash_node = F.min(least(hash_node("node"), hash_node("neighbour")))
    return (
        symmetrise_edges(edges).groupBy("node").agg(min_hash_node["id"].alias("group"))
    )


def _relabel_nodes(df: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their groups. Nodes without a group are unchanged."""
    mapping = groups.select(col("node").alias(column), col("group").alias("_group"))
    return (
        lookup_join(df, mapping, [column])
        .withColumn(column, coalesce("_group", column))
        .select(*df.columns)
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run PageRank weighted by edge `weight`, returning the `degree` and `score` of each `node` that has an edge."""
    links = checkpointed(symmetrise_edges(edges.select("node_a", "node_b", "weight")))
    nodes, node_bytes = checkpoint_with_size(
        links.groupBy("node").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)

    # Edges are symmetric, so a node's degree and strength can be recomputed from its incoming links without a join.
    incoming_score = F.sum(col("score") * col("weight") / col("strength"))
    scores = nodes.withColumn("score", lit(uniform_score))
    for iteration in range(1, iterations + 1):
        scores = (
            lookup_join(
                links, broadcast_if_small(scores, node_bytes), ["node"], "inner"
            )
            .groupBy(col("neighbour").alias("node"))
            .agg(
                count("*").alias("degree"),
                F.sum("weight").alias("strength"),
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
            )
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpointed(scores)
    return scores.select("node", "degree", "score")
