"""Graph algorithms implemented as iterative joins. They run to convergence, with no depth limit.

Edges are (`src`, `dst`) rows. Nodes can be of any orderable type, including structs. Each iteration is
materialised to shared storage, and only counts are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, least, lit

from mirrorlog.operators.frames import union_all
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.operators.skew import HotKeys, salted_join, with_group_aggregate

# Keep pruning dangling edges while each iteration retains at most this fraction of the edges.
_PRUNING_RATIO_THRESHOLD = 0.75


def find_roots(edges: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return the root (`dst`) of each `src` in a forest, and the distance to it (`steps`).

    Uses pointer jumping: each iteration doubles the distance covered, so a path of length n takes about
    log2(n) iterations.
    """
    unresolved = edges.selectExpr("src", "dst", "1L AS steps", "false AS arrived")
    resolved: list[DataFrame] = []
    while True:
        next_hops = union_all([unresolved, *resolved]).selectExpr(
            "src AS dst", "struct(dst, steps, arrived) AS onward"
        )
        advanced = salted_join(
            unresolved, next_hops, ["dst"], HotKeys.find(unresolved, ["dst"]), "left"
        ).selectExpr(
            "src",
            "coalesce(onward.dst, dst) AS dst",
            "steps + coalesce(onward.steps, 0) AS steps",
            "coalesce(onward.arrived, true) AS arrived",
        )
        materialised = scratch.save(advanced)
        resolved = scratch.extended(resolved, materialised.filter("arrived"))
        unresolved = materialised.filter("NOT arrived")
        if unresolved.isEmpty():
            return union_all(resolved).select("src", "dst", "steps")


def label_components(edges: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Label each `node` connected to another node with the minimum node of its component (`leader`).

    Each node is linked to its smallest neighbour if that is smaller than itself, and each resulting tree is
    contracted to a single node. This at least halves a component every two iterations, regardless of topology.
    """
    labels = edges.selectExpr("src AS node", "dst AS leader").limit(0)
    while True:
        oriented_edges = edges.filter("src != dst").selectExpr(
            "greatest(src, dst) AS src", "least(src, dst) AS dst"
        )
        edges = scratch.save(oriented_edges.distinct())
        if edges.isEmpty():
            return labels.unionByName(
                labels.selectExpr("leader AS node", "leader").distinct()
            )
        roots = find_roots(
            scratch.save(edges.groupBy("src").agg(F.min("dst").alias("dst"))), scratch
        )
        new_labels = roots.selectExpr("src AS node", "dst AS leader")
        labels = scratch.save(
            _replace_with_roots(labels, ["leader"], roots).unionByName(new_labels)
        )
        edges = _replace_with_roots(edges, ["src", "dst"], roots)


def connected_components(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchStore
) -> DataFrame:
    """Return each `node` with the minimum node (`leader`) and `size` of its connected component."""
    labels = nodes.join(label_components(edges, scratch), "node", "left")
    return _with_component_size(
        scratch.save(labels.selectExpr("node", "coalesce(leader, node) AS leader"))
    )


def _replace_with_roots(
    rows: DataFrame, columns: Sequence[str], roots: DataFrame
) -> DataFrame:
    """Replace the nodes in `columns` of materialised `rows` with their roots, salting high-degree nodes to avoid skew."""
    joined = rows
    for column in columns:
        root_lookup = roots.selectExpr(f"src AS {column}", f"dst AS {column}_root")
        joined = salted_join(
            joined, root_lookup, [column], HotKeys.find(rows, [column]), "left"
        )
    # Replace nodes after all joins: doing so earlier would create many identical rows, which get the same salt.
    return joined.withColumns(
        {column: coalesce(f"{column}_root", column) for column in columns}
    ).select(rows.columns)


def _with_component_size(labels: DataFrame) -> DataFrame:
    labels_with_size = with_group_aggregate(
        labels, ["leader"], "size", count("*"), HotKeys.find(labels, ["leader"])
    )
    return labels_with_size.select("node", "leader", "size")


def find_cyclic_components(edges: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return each `node` on a cycle with the minimum node (`leader`) and `size` of its strongly connected component.

    All nodes in a component share the same minimum forward-reachable and backward-reachable nodes. If the two
    are equal, that node is the leader. Edges whose endpoints have different minima cannot be on a cycle and are
    dropped, which splits the graph for the next iteration. Each iteration holds at most a few rows per edge.
    """
    edges = scratch.save(edges.select("src", "dst").distinct())
    members = [edges.selectExpr("src AS node", "src AS leader").limit(0)]
    while not edges.isEmpty():
        edges = _prune_dangling_edges(edges, scratch)
        min_reachable = _find_min_reachable(edges, scratch)
        candidate_edges = edges.join(
            min_reachable.withColumnRenamed("node", "src"), "src"
        ).join(
            min_reachable.withColumnRenamed("node", "dst"), ["dst", "ahead", "behind"]
        )
        candidate_edges = scratch.save(candidate_edges)
        members.append(
            candidate_edges.filter("ahead = behind").selectExpr(
                "src AS node", "ahead AS leader"
            )
        )
        edges = candidate_edges.filter("ahead != behind").select("src", "dst")
    return _with_component_size(union_all(members).distinct())


def _prune_dangling_edges(edges: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Repeatedly remove edges from source nodes or to sink nodes, as long as the graph shrinks quickly."""
    edge_count = edges.count()
    while True:
        remaining_edges = edges
        for endpoint, opposite_endpoint in (("dst", "src"), ("src", "dst")):
            connected_nodes = edges.selectExpr(
                f"{opposite_endpoint} AS {endpoint}"
            ).distinct()
            remaining_edges = salted_join(
                remaining_edges,
                connected_nodes,
                [endpoint],
                HotKeys.find(edges, [endpoint]),
                "left_semi",
            )
        edges = scratch.save(remaining_edges)
        previous_count = edge_count
        edge_count = edges.count()
        if not 0 < edge_count <= _PRUNING_RATIO_THRESHOLD * previous_count:
            return edges


def _find_min_reachable(edges: DataFrame, scratch: ScratchStore) -> DataFrame:
    """For each `node`, find the minimum node it can reach (`ahead`) and the minimum node that can reach it (`behind`).

    Each node takes the minimum label from its neighbours and from one `far` node whose distance doubles every
    iteration (pointer jumping), so a long cycle converges in a logarithmic number of iterations.
    """
    neighbours = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, asked)"
    )
    state = scratch.save(
        neighbours.groupBy("forward", "node")
        .agg(F.min("asked").alias("far"))
        .withColumn("best", least("node", "far"))
    )
    improved, join_keys = True, ["forward", "asked"]
    while improved:
        lookups = neighbours.withColumn("is_far", lit(False)).unionByName(
            state.selectExpr("forward", "node", "far AS asked", "true AS is_far")
        )
        current_labels = state.selectExpr("forward", "node AS asked", "best", "far")
        candidate_labels = salted_join(
            lookups, current_labels, join_keys, HotKeys.find(lookups, join_keys)
        )
        next_state = (
            candidate_labels.selectExpr(
                "forward", "node", "best", "if(is_far, far, NULL) AS far"
            )
            .unionByName(
                state.selectExpr("forward", "node", "best", "best AS known"),
                allowMissingColumns=True,
            )
            .groupBy("forward", "node")
            .agg(*(F.min(name).alias(name) for name in ("best", "far", "known")))
        )
        state = scratch.save(next_state)
        improved = not state.filter("best < known").isEmpty()
    return scratch.save(
        state.groupBy("node").agg(
            expr("coalesce(min(best) FILTER (WHERE forward), node) AS ahead"),
            expr("coalesce(min(best) FILTER (WHERE NOT forward), node) AS behind"),
        )
    )


def sum_path_weights(edges: DataFrame, scratch: ScratchStore) -> DataFrame:
    """For each `src` and each reachable leaf `dst`, sum the product of `weight` over all paths.

    `depth` is the length of the longest path. Nodes that can reach a cycle are excluded. Paths are never
    enumerated: each iteration substitutes a node's paths into those that end at it, then aggregates by
    (`src`, `dst`). A node is substituted once at most one of its destinations is not a leaf, which halves long
    chains without multiplying unresolved paths.
    """
    paths = scratch.save(
        _aggregate_paths(edges.withColumn("depth", lit(1)), "src", "dst")
    )
    hot_src_keys = HotKeys.find(paths, ["src"])
    internal_nodes = paths.selectExpr("src AS dst", "true AS is_open").distinct()
    paths = salted_join(
        paths, internal_nodes, ["dst"], HotKeys.find(paths, ["dst"]), "left"
    )
    resolved: list[DataFrame] = []
    while True:
        materialised = scratch.save(
            with_group_aggregate(
                paths, ["src"], "open_terms", count("is_open"), hot_src_keys
            )
        )
        newly_resolved = materialised.filter("open_terms = 0")
        # Each iteration resolves at least the deepest node that cannot reach a cycle. If none did, the rest all reach one.
        if newly_resolved.isEmpty():
            return union_all([newly_resolved, *resolved]).select(
                "src", "dst", "weight", "depth"
            )
        substitutions = union_all(
            [materialised.filter("open_terms <= 1"), *resolved]
        ).selectExpr("src AS dst", "struct(dst, weight, depth, is_open) AS part")
        unresolved = materialised.filter("open_terms > 0")
        hot_dst_keys = HotKeys.find(unresolved, ["dst"])
        extended_paths = salted_join(
            unresolved, substitutions, ["dst"], hot_dst_keys, "left"
        ).selectExpr(
            "src",
            "coalesce(part.dst, dst) AS dst",
            "if(part IS NULL, is_open, part.is_open) AS is_open",
            "weight * coalesce(part.weight, 1) AS weight",
            # On a cycle, depth doubles every iteration and may overflow; those rows are never returned.
            "try_add(depth, coalesce(part.depth, 0)) AS depth",
        )
        resolved = scratch.extended(resolved, newly_resolved)
        paths = _aggregate_paths(extended_paths, "src", "dst", "is_open")


def _aggregate_paths(paths: DataFrame, *keys: str) -> DataFrame:
    return paths.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), F.max("depth").alias("depth")
    )
