"""Graph traversals that support paths of any length and cycles.

Edges are rows of ``source`` and ``target``. Each iteration is checkpointed to shared storage, which truncates
lineage and lets the job survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from quarterhouse.operators.columns import union_all
from quarterhouse.operators.skew import lookup_join
from quarterhouse.session import checkpoint_rows, checkpoint_and_count

_LEVELS_PER_MERGE = 16


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every distinct ``source`` and ``target`` pair connected by a path of one or more edges.

    Intended for hierarchies, where each node reaches few others. Each iteration joins only the most distant
    pairs so far to all known pairs, doubling the path length covered.
    """
    hops, distance = col("hops"), 1
    direct_pairs = edges.select("source", "target", lit(1).alias("hops")).distinct()
    closure, frontier_size = checkpoint_and_count(direct_pairs, hops == distance)
    while frontier_size:
        frontier = closure.where(hops == distance).select(
            "source", col("target").alias("via")
        )
        extended_paths = frontier.join(
            closure.withColumnRenamed("source", "via"), "via"
        )
        pairs = closure.unionByName(
            extended_paths.select("source", "target", (hops + distance).alias("hops"))
        )
        distance *= 2
        shortest_paths = pairs.groupBy("source", "target").agg(
            F.min(hops).alias("hops")
        )
        closure, frontier_size = checkpoint_and_count(shortest_paths, hops == distance)
    return closure.drop("hops")


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Resolve each chain to its terminal node. ``source`` must be unique, and a null ``target`` ends a chain.

    Returns ``source``, ``end``, ``hops`` and ``dangling``, which is true if the end never appears as a source.
    The last three are null for a chain that enters a cycle.

    Uses pointer jumping, doubling the lookahead in each iteration. While any unresolved chain has an end, at
    least one resolves in the next iteration, so an iteration without progress means only cycles remain.
    """
    is_terminal = col("target").isNull()
    is_unresolved = col("dangling").isNull()
    first_hops = edges.select(
        "source",
        coalesce("target", "source").alias("end"),
        (~is_terminal).cast("bigint").alias("hops"),
        when(is_terminal, False).alias("dangling"),
    )
    chains, unresolved_count = checkpoint_and_count(first_hops, is_unresolved)
    previous_count = None
    while unresolved_count not in (0, previous_count):
        successors = chains.toDF("end", "next_end", "next_hops", "next_dangling")
        extended_chains = (
            chains.where(is_unresolved)
            .join(successors, "end", "left")
            .select(
                "source",
                coalesce("next_end", "end").alias("end"),
                (col("hops") + zeroifnull("next_hops")).alias("hops"),
                when(col("next_end").isNull(), True)
                .otherwise(col("next_dangling"))
                .alias("dangling"),
            )
        )
        previous_count = unresolved_count
        updated_chains = chains.where(~is_unresolved).unionByName(extended_chains)
        chains, unresolved_count = checkpoint_and_count(
            updated_chains.hint("rebalance"), is_unresolved
        )
    return chains.withColumns(
        {name: when(~is_unresolved, col(name)) for name in ("end", "hops")}
    )


def breadth_first_search(edges: DataFrame) -> DataFrame:
    """Run a multi-source BFS, returning each reachable ``node`` with its minimum ``depth`` and its ``parent``.

    An edge with a null ``source`` marks its target as a root. The parent is the smallest predecessor in the previous
    level. Each iteration expands one level from all roots. Edges into visited nodes are pruned periodically, so
    later iterations scan fewer edges and only need to check the most recent levels for visited nodes.
    """

    def build_level(incoming_edges: DataFrame, depth: int) -> DataFrame:
        nodes = incoming_edges.groupBy(col("target").alias("node"))
        return nodes.agg(lit(depth).alias("depth"), F.min("source").alias("parent"))

    edges, depth = checkpoint_rows(edges.select("source", "target")), 0
    frontier, frontier_size = checkpoint_and_count(
        build_level(edges.where(col("source").isNull()), depth), lit(True)
    )
    merged_levels, recent_levels = [], [frontier]
    while frontier_size:
        depth += 1
        frontier_edges = lookup_join(
            edges, frontier.select(col("node").alias("source")), ["source"], "left_semi"
        )
        unvisited = build_level(frontier_edges, depth).join(
            union_all(recent_levels), "node", "left_anti"
        )
        frontier, frontier_size = checkpoint_and_count(unvisited, lit(True))
        if len(recent_levels) == _LEVELS_PER_MERGE:
            merged_levels.append(
                checkpoint_rows(union_all(recent_levels).hint("rebalance"))
            )
            visited = merged_levels[-1].select(col("node").alias("target"))
            edges = checkpoint_rows(
                lookup_join(edges, visited, ["target"], "left_anti")
            )
            recent_levels = []
        recent_levels.append(frontier)
    return union_all([*merged_levels, *recent_levels])
