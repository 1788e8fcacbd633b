"""Graph algorithms that take few passes at any depth. Each pass is materialized, so executor loss costs at most one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from indexloom.operators.skew import lookup_join
from indexloom.sizing import is_broadcastable
from indexloom.storage.scratch import materialize, materialize_with_metric

_BROADCAST_HOPS = 5
_JUMPS_PER_EDGE = 8


def hops_per_pass(edges: DataFrame) -> int:
    """Return the number of hops to take before materializing. Broadcast edges need no shuffle per hop."""
    return _BROADCAST_HOPS if is_broadcastable(edges) else 1


def find_ancestors(nodes: DataFrame, start_nodes: DataFrame | None = None) -> DataFrame:
    """Return `node`, `ancestor` and `depth`, given one row per `node` with its `parent`.

    Each node is its own ancestor at depth 0. A chain ends at a null, unknown or already visited parent.
    Each pass at least doubles the resolved length of every unfinished chain. If `start_nodes` is given,
    other nodes are traversed only as far as needed to resolve the start nodes.
    """
    all_chains = nodes.select(
        "node", array("node").alias("line"), col("parent").alias("next")
    )
    chains = (
        all_chains
        if start_nodes is None
        else all_chains.join(start_nodes.toDF("node"), "node", "left_semi")
    )
    while True:
        chains, n_unfinished = _extend_ancestor_chains(chains, all_chains)
        if not n_unfinished:
            return chains.select("node", posexplode("line").alias("depth", "ancestor"))
        all_chains = (
            chains
            if start_nodes is None
            else _extend_ancestor_chains(all_chains, all_chains)[0]
        )


class DirectedGraph:
    """A graph of `source` to `target` edges that can be traversed from given start nodes.

    Jump tables spanning 2, 4, 8, ... edges speed up traversal of long chains. They are built lazily,
    and only while they are not much larger than the graph.
    """

    def __init__(self, edges: DataFrame):
        self.edges, self._n_edges = materialize_with_metric(
            edges.select("source", "target").distinct(), count("*")
        )
        self._jumps, self._is_dense = [self.edges], False

    def paths_from(self, start_nodes: DataFrame) -> DataFrame:
        """Return `source`, `target` and shortest `distance` for all nodes reachable from each start node.

        A start node reaches itself only through a cycle.
        """
        sources = start_nodes.toDF("source").distinct()
        start_edges = lookup_join(
            self.edges, sources, "source", "left_semi", spread_by="target"
        )
        paths = start_edges.withColumn("distance", lit(1))
        search_depth = 1
        while True:
            n_hops = hops_per_pass(self._jumps[-1])
            # If the graph is broadcastable, one source's paths fit in a task and need no shuffle per hop.
            paths = paths.repartition("source") if n_hops > 1 else paths
            for _ in range(n_hops):
                level = min(search_depth.bit_length(), len(self._jumps)) - 1
                paths = _extend_paths(
                    paths, search_depth, self._jumps[level], 1 << level
                )
                search_depth = search_depth + (1 << level)
            paths, frontier_size = materialize_with_metric(
                paths, count_if(col("distance") == search_depth)
            )
            if not frontier_size:
                return paths
            while len(self._jumps) < search_depth.bit_length() and not self._is_dense:
                self._double_jumps()

    def loops_among(self, reachable: DataFrame) -> DataFrame:
        """Return the nodes on a cycle, given the output of `paths_from` plus its start nodes at distance 0.

        All nodes in a cycle are reachable from the same start nodes, and at least one of its edges is a
        back edge, meaning it does not increase the distance. The search therefore covers only edges between
        nodes with the same start nodes, and begins at back edge targets. A node is on a cycle if one such
        target reaches it in both the forward and the reversed graph.
        """
        reachable = reachable.toDF("start", "node", "distance")
        nodes = reachable.groupBy("node").agg(
            bit_xor(xxhash64("start")), F.min("distance")
        )
        edges = self.edges
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            edges = lookup_join(
                edges,
                nodes.toDF(endpoint, f"{endpoint}_starts", f"{endpoint}_level"),
                endpoint,
                "inner",
                spread_by=other_endpoint,
            )
        is_back_edge = col("target_level") <= col("source_level")
        edges, n_back_edges = materialize_with_metric(
            edges.filter("source_starts = target_starts"), count_if(is_back_edge)
        )
        if not n_back_edges:
            return reachable.select("node").limit(0)
        # Use the disjoint union of the graph and its reverse so that one traversal covers both directions.
        forward_edges = edges.select(
            _endpoint_struct("source", False), _endpoint_struct("target", False)
        )
        reverse_edges = edges.select(
            _endpoint_struct("target", True), _endpoint_struct("source", True)
        )
        start_nodes = edges.filter(is_back_edge).select(
            explode(
                array(
                    _endpoint_struct("target", False), _endpoint_struct("target", True)
                )
            )
        )
        paths = DirectedGraph(
            forward_edges.union(reverse_edges).toDF("source", "target")
        ).paths_from(start_nodes)
        direction_counts = paths.groupBy(
            col("source.node").alias("end"), col("target.node").alias("node")
        ).count()
        return direction_counts.filter(col("count") == 2).select("node").distinct()

    def _double_jumps(self) -> None:
        jumps = self._jumps[-1]
        endpoints = jumps.select(
            posexplode(array("source", "target")).alias("is_in", "node")
        ).groupBy("node")
        n_joined = (
            endpoints.agg((F.sum("is_in") * F.sum(1.0 - col("is_in"))).alias("n"))
            .agg(F.sum("n"))
            .first()[0]
        )
        self._is_dense = n_joined > _JUMPS_PER_EDGE * self._n_edges
        if not self._is_dense:
            first_jump = jumps.toDF("source", "via")
            second_jump = jumps.toDF("via", "target")
            joined = lookup_join(
                first_jump, second_jump, "via", "inner", spread_by="source"
            )
            self._jumps.append(
                materialize(joined.select("source", "target").distinct())
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node, `root`, given undirected edges (`a`, `b`). Roots are omitted.

    Each pass links every node to its smallest neighbour and contracts the resulting trees into
    their roots. The node count at least halves every two passes, and converged components have no edges left.
    """
    active_edges, n_edges = _deduplicate_edges(edges)
    roots = active_edges.limit(0).toDF("node", "root")
    while n_edges:
        new_roots = _resolve_roots(
            active_edges.groupBy("a").agg(F.min("b")).toDF("node", "root")
        )
        roots = _replace_with_root(
            roots, "root", new_roots, spread_by="node"
        ).unionByName(new_roots)
        partly_contracted = _replace_with_root(
            active_edges, "a", new_roots, spread_by="b"
        )
        active_edges, n_edges = _deduplicate_edges(
            _replace_with_root(partly_contracted, "b", new_roots, spread_by="a")
        )
        if n_edges:
            roots = materialize(roots)
    return roots


def _endpoint_struct(node_col: str, is_reversed: bool) -> Column:
    return struct(col(node_col).alias("node"), lit(is_reversed).alias("is_reversed"))


def _extend_ancestor_chains(
    chains: DataFrame, known_chains: DataFrame
) -> tuple[DataFrame, int]:
    """Extend each chain using `known_chains`. Return the extended chains and the number still unfinished."""
    extended_chain = array_union("line", coalesce("more", array())).alias("line")
    unvisited_next = when(~array_contains("line", col("after")), col("after")).alias(
        "next"
    )
    chain_lookup = known_chains.toDF("next", "more", "after")
    for _ in range(hops_per_pass(chain_lookup)):
        joined = lookup_join(chains, chain_lookup, "next", "left", spread_by="node")
        chains = joined.select("node", extended_chain, "after").select(
            "node", "line", unvisited_next
        )
    return materialize_with_metric(chains, count("next"))


def _extend_paths(
    paths: DataFrame, search_depth: int, jumps: DataFrame, jump_length: int
) -> DataFrame:
    """Extend the shortest paths known up to `search_depth`, using `jumps` that each span `jump_length` edges."""
    jump_flags = when(
        col("distance") > search_depth - jump_length, lit([False, True])
    ).otherwise(lit([False]))
    candidates = paths.withColumn("jumps", explode(jump_flags))
    jump_lookup = jumps.toDF("target", "further").withColumn("jumps", lit(True))
    extended = lookup_join(
        candidates, jump_lookup, ["target", "jumps"], "left", spread_by="source"
    )
    distance = col("distance") + when(col("further").isNull(), 0).otherwise(jump_length)
    by_endpoints = extended.groupBy(
        "source", coalesce("further", "target").alias("target")
    )
    return by_endpoints.agg(F.min(distance).alias("distance"))


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges and their count, dropping self-loops and normalizing so that `a` > `b`."""
    normalized = (
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b"), least("a", "b"))
        .toDF("a", "b")
    )
    return materialize_with_metric(normalized.distinct(), count("*"))


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each `node`'s `root` pointer to the root of its tree by pointer jumping."""
    while True:
        parent_lookup = pointers.select(
            col("node").alias("root"), col("root").alias("above")
        )
        for _ in range(hops_per_pass(parent_lookup)):
            joined = lookup_join(
                pointers.select("node", "root"),
                parent_lookup,
                "root",
                "left",
                spread_by="node",
            )
            pointers = joined.select(
                "node", coalesce("above", "root").alias("root"), "above"
            )
        pointers, n_updated = materialize_with_metric(pointers, count("above"))
        if not n_updated:
            return pointers.drop("above")


def _replace_with_root(
    df: DataFrame, node_col: str, roots: DataFrame, *, spread_by: str
) -> DataFrame:
    joined = lookup_join(
        df, roots.toDF(node_col, "_root"), node_col, "left", spread_by=spread_by
    )
    return joined.withColumn(node_col, coalesce("_root", node_col)).select(df.columns)
