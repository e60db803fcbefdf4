"""Connected components using the connect, shortcut and alter operations of Liu and Tarjan (2019)."""

from pyspark.sql import DataFrame

from tabrisk.frames import named
from tabrisk.llm.rows import build_lookup
from tabrisk.sources.storage import materialize_as_parquet


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, label each ``node`` with its ``component``, the smallest reachable node ID.

    The root of each component has no output row. A node's parent is the minimum of itself and its neighbours. Each
    iteration redirects parent edges to the grandparent and replaces every other edge with one between its endpoints'
    parents, until every component is a star. The edge count never grows, and a node's adjacency list is never
    collected in a single task.
    """
    while True:
        oriented_cols = named(node="greatest(node, other)", other="least(node, other)")
        edges_df = materialize_as_parquet(
            pairs_df.filter("node != other").select(*oriented_cols).distinct()
        )
        candidates_df = edges_df.selectExpr(
            "stack(2, node, other, other, other) AS (node, lower)"
        )
        parent_lookup = build_lookup(
            candidates_df.groupBy("node").agg(
                *named(parent="min(lower)", n="count(*)")
            ),
            "node",
        )
        if not parent_lookup.table.filter("parent < node AND n > 1").count():
            return edges_df.withColumnRenamed("other", "component")
        joined_df = parent_lookup.attach(
            parent_lookup.attach(edges_df), node="other", parent="others_parent"
        )
        pairs_df = joined_df.select(
            *named(node="if(other = parent, node, parent)", other="others_parent")
        )
