"""Join-based graph algorithms. Both take a number of iterations logarithmic in the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to the
    lowest-hash node among itself and its neighbours, then contracts the edges, removing a constant
    fraction of the nodes. A high-degree node costs one partial aggregate, as its neighbours are never
    collected or paired. Nodes with no edge to another node are excluded.
    """
    contractions = []
    remaining_edges = materialize(_normalize_edges(edges))
    while not remaining_edges.isEmpty():
        neighbours = remaining_edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = f"min(struct(xxhash64({len(contractions)}, neighbour), neighbour)).neighbour"
        contraction = materialize(
            neighbours.groupBy("node").agg(*named(component=representative))
        )
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            remaining_edges = remaining_edges.join(
                contraction.toDF(endpoint, f"{endpoint}_group"), endpoint
            )
        remaining_edges = materialize(
            _normalize_edges(remaining_edges.selectExpr("a_group AS a", "b_group AS b"))
        )

    labels = (
        contractions.pop()
        if contractions
        else remaining_edges.toDF("node", "component")
    )
    for contraction in reversed(contractions):
        relabelled = contraction.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def roll_up_tree(nodes: DataFrame) -> DataFrame:
    """Resolve ``(node, parent, amount)`` rows to ``root``, ``depth``, ``subtree_nodes`` and ``subtree_amount``.

    A node whose parent is null or unknown is a root. Root and depth are null if the parent chain leads
    to a cycle. The subtree of a node on a cycle is every node that reaches the cycle, counted once.

    Uses pointer jumping: each iteration doubles the distance to each node's ancestor pointer and
    propagates partial totals up to that ancestor. The state stays at one row per node regardless of
    tree depth, because the transitive closure is never built.
    """
    parent_lookup = nodes.selectExpr("node AS parent", "node AS ancestor")
    state = materialize(
        nodes.join(parent_lookup, "parent", "left").selectExpr(
            "node",
            "ancestor",
            "node AS top",
            "0 AS steps",
            "node AS least_passed",
            "1L AS subtree_nodes",
            "CAST(amount AS decimal(38,2)) AS subtree_amount",
        )
    )
    for _ in range(state.count().bit_length()):
        if state.filter("ancestor IS NOT NULL").isEmpty():
            break
        state = materialize(_jump_pointers(state))

    # A pointer still set after as many hops as there are nodes has entered a cycle. Every node on the
    # cycle is the target of such a pointer and has visited the cycle's minimum node, which is the cycle id.
    cycle_ids = state.selectExpr("node AS ancestor", "least_passed AS loop")
    nodes_reaching_cycle = (
        state.select("node", "ancestor").join(cycle_ids, "ancestor").join(nodes, "node")
    )
    cycle_totals = nodes_reaching_cycle.groupBy("loop").agg(
        *named(loop_nodes="count(*)", loop_amount="sum(amount)")
    )
    cycle_nodes = (
        nodes_reaching_cycle.selectExpr("ancestor AS node", "loop")
        .distinct()
        .join(cycle_totals, "loop")
    )
    return state.join(cycle_nodes, "node", "left").select(
        "node",
        *named(
            root="CASE WHEN ancestor IS NULL THEN top END",
            depth="CASE WHEN ancestor IS NULL THEN steps END",
            subtree_nodes="coalesce(loop_nodes, subtree_nodes)",
            subtree_amount="coalesce(loop_amount, subtree_amount)",
        ),
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Run one pointer jump. ``top`` is the last node visited before ``ancestor``, ``steps`` levels above the node."""
    ancestor_state = state.selectExpr(
        "node AS ancestor", "struct(ancestor, top, steps, least_passed) AS above"
    )
    descendant_totals = (
        state.selectExpr("ancestor AS node", "subtree_nodes", "subtree_amount")
        .groupBy("node")
        .agg(
            *named(nodes_below="sum(subtree_nodes)", amount_below="sum(subtree_amount)")
        )
    )
    joined = state.join(ancestor_state, "ancestor", "left").join(
        descendant_totals, "node", "left"
    )
    return joined.select(
        "node",
        *named(
            ancestor="above.ancestor",
            top="coalesce(above.top, top)",
            steps="steps + coalesce(above.steps + 1, 0)",
            least_passed="least(least_passed, above.least_passed)",
            subtree_nodes="subtree_nodes + coalesce(nodes_below, 0)",
            subtree_amount="subtree_amount + coalesce(amount_below, 0)",
        ),
    )
