"""Connected components of a graph of any size.

Every round maps each node to its neighbour (or itself) of smallest random priority and
relabels the edges by that map, which keeps components connected and, in expectation, shrinks
the graph by a constant factor, whatever its shape or the order of its ids.  Rounds end when no
edge between different nodes is left.  The maps are then applied one after the other, the
smallest first.  Each round's tables are written to the shared folder, so the joins read plain
tables whose skewed keys (the centre of a large component) adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nblens.sources.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``src, dst``, of one orderable type).

    Nodes share a root exactly when a path of edges joins them.  A root is some node of the
    component, not necessarily the smallest.  Edges with a null end are ignored; a node whose
    only edges lead to itself gets itself as root.
    """
    both = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    live = stored(both.select("src", "dst").distinct(), "edges")
    maps: list[DataFrame] = []
    while not live.isEmpty():
        priority = F.struct(F.xxhash64("near", F.lit(len(maps))).alias("p"), F.col("near").alias("to"))
        ends = live.select(F.explode(F.array(
            F.struct(F.col("src").alias("node"), F.col("dst").alias("near")),
            F.struct(F.col("dst").alias("node"), F.col("src").alias("near")),
            F.struct(F.col("src").alias("node"), F.col("src").alias("near")),
            F.struct(F.col("dst").alias("node"), F.col("dst").alias("near")))).alias("e")).select("e.*")
        step = stored(ends.groupBy("node").agg(F.min(priority)["to"].alias("to")), "contraction")
        maps.append(step)
        left = step.select(F.col("node").alias("src"), F.col("to").alias("a"))
        right = step.select(F.col("node").alias("dst"), F.col("to").alias("b"))
        live = stored(live.join(left, "src").join(right, "dst").where(F.col("a") != F.col("b"))
                      .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "edges")
    if not maps:
        return live.select(F.col("src").alias("node"), F.col("src").alias("root"))
    roots = maps.pop().select("node", F.col("to").alias("root"))
    while maps:
        later = roots.select(F.col("node").alias("to"), "root")
        roots = maps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
        roots = stored(roots, "roots") if len(maps) % 4 == 3 else roots
    return roots
