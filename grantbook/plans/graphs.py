"""Iterative graph algorithms built on joins. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.plans.joins import build_agg_columns, lookup, union_all
from grantbook.plans.lineage import counted, materialize, materialize_with_metrics

# Nodes with a higher out-degree have their edges salted across several partitions.
_EDGES_PER_LANE = 50_000


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Find the ancestor path of every node in an ``(id, parent, label)`` hierarchy.

    Returns ``id``; ``ancestors``, the distinct nodes on the path, starting with the node itself;
    their ``labels``; and ``status``, which is ``rooted``, ``orphaned`` (a parent is missing) or
    ``cyclic``. Uses pointer jumping: each iteration appends the next ancestor's path, so path
    lengths double and a tree of depth d takes log2(d) iterations.
    """
    paths = nodes.selectExpr(
        "id",
        "array(id) AS ancestors",
        "array(label) AS labels",
        "parent AS next",
        "IF(parent IS NULL, 'rooted', NULL) AS status",
    )
    completed_paths = [paths.where("status IS NOT NULL")]
    active_paths = paths.where("status IS NULL")
    while True:
        ancestor_paths = union_all([*completed_paths, active_paths]).selectExpr(
            "id AS next",
            "ancestors AS more",
            "labels AS more_labels",
            "next AS beyond",
            "status AS ending",
        )
        extended_paths = (
            active_paths.join(ancestor_paths, "next", "left")
            .withColumn(
                "ancestors", F.expr("array_union(ancestors, coalesce(more, array()))")
            )
            .selectExpr(
                "id",
                "ancestors",
                "slice(labels || coalesce(more_labels, array()), 1, size(ancestors)) AS labels",
                "beyond AS next",
                """CASE WHEN more IS NULL THEN 'orphaned'
                        WHEN array_contains(ancestors, beyond) THEN 'cyclic'
                        ELSE ending END AS status""",
            )
        )
        extended_paths, active_count = counted(extended_paths, "status IS NULL")
        completed_paths.append(extended_paths.where("status IS NOT NULL"))
        if not active_count:
            return union_all(completed_paths).drop("next")
        active_paths = extended_paths.where("status IS NULL")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and an arbitrary ``component`` label for undirected ``(a, b)`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Every node merges into the member of its neighbourhood with the lowest hash.
    The graph shrinks by a constant factor per iteration, even if it is one long chain.
    """
    mappings = []
    for iteration in count():
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (id, neighbour)")
        min_neighbours = adjacency.groupBy("id").agg(
            F.expr(f"min_by(neighbour, xxhash64(neighbour, {iteration})) AS neighbour")
        )
        is_local_min = f"xxhash64(id, {iteration}) < xxhash64(neighbour, {iteration})"
        mapping = materialize(
            min_neighbours.selectExpr(
                "id", f"IF({is_local_min}, id, neighbour) AS component"
            )
        )
        mappings.append(mapping)
        edges, edge_count = counted(
            edges.join(mapping.toDF("a", "x"), "a")
            .join(mapping.toDF("b", "y"), "b")
            .where("x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
            .distinct()
        )
        if not edge_count:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = lookup(
            mapping, labels.toDF("component", "final"), "component"
        ).selectExpr("id", "coalesce(final, component) AS component")
    return labels


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Compute shortest-path distances from the origin in many directed graphs at once.

    ``edges`` has ``(graph, source, target)``, where a null source denotes the origin. Returns
    ``(graph, node, distance)`` for reachable nodes.

    Each iteration relaxes all edges, as in Bellman-Ford. It also compresses paths: an edge whose
    source has a single predecessor is rewired to start at that predecessor. This never adds an edge
    and halves every chain, so a chain of length n takes log2(n) iterations instead of n.
    """
    weighted_edges, max_path_length = counted(
        edges.distinct().selectExpr("*", "1L AS length")
    )
    improved = True
    while improved:
        inbound_stats = weighted_edges.groupBy("graph", F.expr("target AS node")).agg(
            *build_agg_columns(
                distance="min(IF(source IS NULL, length, NULL))",
                predecessors="count(source)",
                predecessor="min(source)",
                step_back="min(IF(source IS NULL, NULL, length))",
            )
        )
        non_origin_edges = weighted_edges.where("source IS NOT NULL").withColumnRenamed(
            "source", "node"
        )
        # Each edge yields up to two candidates: an edge from the origin, if its source has been
        # reached, and the edge itself or its shortcut, if its source still has predecessors.
        candidates = lookup(
            non_origin_edges, inbound_stats, ["graph", "node"], "inner"
        ).selectExpr(
            "graph",
            "target",
            """stack(2,
                CAST(NULL AS bigint), distance + length,
                IF(predecessors = 1, predecessor, node),
                CASE predecessors WHEN 0 THEN NULL WHEN 1 THEN step_back + length ELSE length END
            ) AS (source, length)""",
        )
        valid_candidates = candidates.where(
            f"length <= {max_path_length} AND NOT source <=> target"
        )
        known_distances = weighted_edges.where("source IS NULL").selectExpr(
            "*", "length AS before"
        )
        relaxed_edges = (
            union_all([known_distances, valid_candidates])
            .groupBy("graph", "source", "target")
            .agg(*build_agg_columns(length="min(length)", before="min(before)"))
        )
        weighted_edges, improved = counted(
            relaxed_edges, "source IS NULL AND NOT length <=> before"
        )
        weighted_edges = weighted_edges.drop("before")
    return weighted_edges.where("source IS NULL").selectExpr(
        "graph", "target AS node", "length AS distance"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank of ``(id)`` nodes over distinct ``(source, target, weight)`` edges.

    Returns ``(id, score)``. Each score is a base score shared by all nodes plus the contributions
    of incoming edges, so only nodes with incoming edges take part in the loop. The edges are
    partitioned once and cached; only scores are shuffled.
    """
    outbound_stats = edges.groupBy("source").agg(
        *build_agg_columns(
            total="sum(weight)", lanes=f"ceil(count(*) / {_EDGES_PER_LANE})"
        )
    )
    target_salt_counts = outbound_stats.selectExpr(
        "source AS target", "lanes AS target_lanes"
    )
    transitions = lookup(
        lookup(edges, outbound_stats, "source"), target_salt_counts, "target"
    ).selectExpr(
        "source",
        "pmod(xxhash64(target), lanes) AS lane",
        "target",
        "coalesce(target_lanes, 1) AS lanes",
        "weight / total AS share",
    )
    transitions, edge_count = counted(transitions)
    max_partitions = int(
        transitions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    transitions = transitions.repartition(
        min(max_partitions, edge_count // _EDGES_PER_LANE + 1), "source", "lane"
    )
    transitions = transitions.sortWithinPartitions("source", "lane").persist()

    node_count = max(nodes.count(), 1)
    base_score = 1 / node_count
    contributions = transitions.selectExpr("target", "lanes", "0D AS inflow").limit(0)
    try:
        for _ in range(iterations):
            salted_contributions = contributions.selectExpr(
                "target AS source", "explode(sequence(0L, lanes - 1)) AS lane", "inflow"
            )
            # Keep the base score out of this stage so its generated code is compiled only once.
            inbound_sums, metrics = materialize_with_metrics(
                transitions.join(salted_contributions, ["source", "lane"], "left")
                .groupBy("target", "lanes")
                .agg(
                    *build_agg_columns(
                        bases="sum(share)", extra="sum(share * coalesce(inflow, 0))"
                    )
                ),
                bases="coalesce(sum(bases), 0D)",
                extra="coalesce(sum(extra), 0D)",
            )
            contributions = inbound_sums.selectExpr(
                "target",
                "lanes",
                f"{damping!r}D * ({base_score!r}D * bases + extra) AS inflow",
            )
            # Scores sum to 1, so rank not propagated along an edge is distributed uniformly.
            base_score = (
                1 - damping * (base_score * metrics["bases"] + metrics["extra"])
            ) / node_count
    finally:
        transitions.unpersist()
    return nodes.join(
        contributions.withColumnRenamed("target", "id"), "id", "left"
    ).selectExpr("id", f"{base_score!r}D + coalesce(inflow, 0) AS score")
