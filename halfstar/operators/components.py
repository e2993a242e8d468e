"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame

from halfstar.functions.literals import named
from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import MeasuredTable, measure

# Contraction shrinks the edge set quickly, so scale the task count down with it for the many later iterations.
EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> MeasuredTable:
    """Return ``(node, root)`` for each non-root node of the edges ``(a, b)``; a root is its component's smallest node.

    Each iteration links every node to its smallest neighbour, compresses paths and contracts each tree into its
    root. Two iterations at least halve the node count, so even a long chain converges in O(log n) iterations.
    """
    active_edges = measure(_normalize_edges(edges))
    roots = None
    while active_edges.n_rows:
        n_tasks = 1 + active_edges.n_rows // EDGES_PER_TASK
        remaining = active_edges.df.coalesce(n_tasks)
        merged = _compress_paths(
            remaining.groupBy(*named(node="b"))
            .agg(*named(root="min(a)"))
            .coalesce(n_tasks)
        )
        roots = (
            measure(relabel(roots.df, "root", merged).unionByName(merged.df))
            if roots
            else merged
        )
        active_edges = measure(
            _normalize_edges(
                relabel(relabel(remaining, "a", merged), "b", merged)
            ).coalesce(n_tasks)
        )
    return roots or active_edges.select("b AS node", "a AS root")


def relabel(df: DataFrame, column: str, roots: MeasuredTable) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined = lookup(df, roots.select(f"node AS {column}", "root AS _root"), column)
    return joined.selectExpr(
        *(f"coalesce(_root, {c}) AS {c}" if c == column else c for c in df.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a < b``, and deduplicate."""
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compress_paths(parents: DataFrame) -> MeasuredTable:
    """Point every node directly at its root by pointer jumping, which halves the tree depth on each iteration."""
    pointers = measure(parents)
    while True:
        jumped = relabel(
            pointers.df.selectExpr("*", "root AS parent"), "root", pointers
        )
        pointers = measure(jumped, n_moved="count_if(root != parent)").select(
            "node", "root"
        )
        if not pointers.totals["n_moved"]:
            return pointers
