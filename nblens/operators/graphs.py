"""Graph reports: library co-occurrence, library PageRank and owner copy clusters.

Iterative algorithms run as a loop of DataFrame steps.  Each step's result is
cached while the next is built, and every few steps the lineage is cut with a
reliable ``checkpoint()`` in the session's shared checkpoint folder, so a lost
executor recomputes at most a few steps.  The only values brought to the
driver are scalars that decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nblens.operators.components import connected_components
from nblens.sources.store import stored
from nblens.sources.store import shared_root

CHECKPOINT_EVERY = 8


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Caching first means the checkpoint job reads the cached rows instead of
    computing the plan a second time.
    """
    cached = df.cache()
    out = cached.checkpoint()
    cached.unpersist()
    return out


def library_pair_counts(libraries: DataFrame) -> DataFrame:
    """``lib_a, lib_b, notebook_count`` for libraries imported by the same notebook file.

    Each file's sorted library array is unfolded twice, so ``lib_a < lib_b`` holds, no self-join
    on notebooks is needed and a file's pairs never stand in one row.  The only shuffle is the
    final count per pair.
    """
    libs = F.col("libraries")
    firsts = libraries.where(F.size(libs) >= 2).select("libraries", F.posexplode(libs).alias("at", "lib_a"))
    pairs = firsts.select("lib_a", F.explode(F.slice(libs, F.col("at") + 2, F.size(libs))).alias("lib_b"))
    return pairs.groupBy("lib_a", "lib_b").agg(F.count(F.lit(1)).alias("notebook_count"))


def cooccurrence(libraries: DataFrame) -> DataFrame:
    """Pair counts with the number of files using either library and their Jaccard index.

    ``libraries`` is read twice, so it should be stored.
    """
    singles = (libraries.select(F.explode("libraries").alias("library"))
               .groupBy("library").agg(F.count(F.lit(1)).alias("n")))
    pairs = library_pair_counts(libraries)
    a = singles.select(F.col("library").alias("lib_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("library").alias("lib_b"), F.col("n").alias("n_b"))
    joined = pairs.join(a, "lib_a").join(b, "lib_b")
    either = (F.col("n_a") + F.col("n_b") - F.col("notebook_count")).cast("long")
    return joined.select("lib_a", "lib_b", "notebook_count", either.alias("either_count"),
                         (F.col("notebook_count") / either).alias("jaccard"))


def pagerank(libraries: DataFrame, damping: float = 0.85, rel_tol: float = 1e-5, max_iter: int = 300,
             broadcast_limit: int = 1_000_000) -> DataFrame:
    """PageRank of libraries over the weighted co-occurrence graph.

    ``score(v) = (1-d)/n + d * (sum_u score(u) * w(u,v) / W(u) + D/n)`` where D is
    the score held by libraries without edges.  Power iteration stops when the
    L1 change guarantees every score is within ``rel_tol`` (relative) of the
    fixed point.  The rank vector has one row per library; after counting it,
    it is broadcast to the edge partitions when it has at most
    ``broadcast_limit`` rows, so an iteration shuffles only the per-library sums.
    """
    _ensure_checkpoint_dir(libraries)
    libraries = materialize(libraries.select("libraries"))
    nodes = libraries.select(F.explode("libraries").alias("library")).distinct()
    pairs = library_pair_counts(libraries)
    both = pairs.select(F.col("lib_a").alias("src"), F.col("lib_b").alias("dst"), "notebook_count").unionByName(
        pairs.select(F.col("lib_b").alias("src"), F.col("lib_a").alias("dst"), "notebook_count"))
    out_weight = both.groupBy("src").agg(F.sum("notebook_count").alias("w_out"))
    edges = materialize(both.join(out_weight, "src")
                        .select("src", "dst", (F.col("notebook_count") / F.col("w_out")).alias("p")))
    has_edges = out_weight.select(F.col("src").alias("library"), F.lit(True).alias("linked"), "w_out")
    nodes = materialize(nodes.join(has_edges, "library", "left").select(
        "library", F.coalesce("linked", F.lit(False)).alias("linked"),
        F.coalesce("w_out", F.lit(0)).alias("w_out")))
    stats = nodes.agg(F.count(F.lit(1)), F.count_if(~F.col("linked")), F.sum("w_out")).first()
    n, unlinked, total_weight = int(stats[0]), int(stats[1]), float(stats[2] or 0)
    if n == 0:
        return nodes.select("library", F.lit(0.0).alias("score"))
    # ||r_k - r*||_1 <= d/(1-d) * ||r_k - r_(k-1)||_1 and every score is at least (1-d)/n.
    tol = rel_tol * (1 - damping) ** 2 / (damping * n)
    # Start near the answer: teleport share plus the weighted-degree distribution,
    # which is where the walk without teleport settles on linked libraries.
    degree_share = F.col("w_out") / F.lit(total_weight) if total_weight else F.lit(0.0)
    start = (F.lit((1 - damping) / n) + F.lit(damping) * degree_share
             + F.when(F.lit(total_weight == 0), F.lit(damping / n)).otherwise(F.lit(0.0)))
    # Every library also sends a zero-weight edge to itself carrying its previous
    # score and flag, so one aggregation per step yields the new score of every
    # library together with the old one: a single shuffle per step.
    flow = materialize(edges.select("src", "dst", "p", F.lit(False).alias("own"), F.lit(None).cast("boolean")
                                    .alias("linked"))
                       .unionByName(nodes.select(F.col("library").alias("src"), F.col("library").alias("dst"),
                                                 F.lit(0.0).alias("p"), F.lit(True).alias("own"), "linked")))
    ranks = materialize(nodes.select("library", "linked", start.alias("score")))
    dangling = (1 - damping) * unlinked / n if total_weight else unlinked / n
    cached = None
    for step in range(1, max_iter + 1):
        vector = ranks.select(F.col("library").alias("src"), "score")
        if n <= broadcast_limit:
            vector = F.broadcast(vector)
        sums = (flow.join(vector, "src").groupBy("dst")
                .agg(F.sum(F.col("score") * F.col("p")).alias("c"),
                     F.max(F.when(F.col("own"), F.col("score"))).alias("old"),
                     F.max(F.when(F.col("own"), F.col("linked"))).alias("linked")))
        new = sums.select(F.col("dst").alias("library"), "linked", "old",
                          (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("c") + F.lit(dangling / n)))
                          .alias("score"))
        new = materialize(new) if step % CHECKPOINT_EVERY == 0 else new.cache()
        delta, dangling = new.agg(F.sum(F.abs(F.col("score") - F.col("old"))),
                                  F.sum(F.when(~F.col("linked"), F.col("score")).otherwise(0.0))).first()
        if cached is not None:
            cached.unpersist()
        cached = ranks = new
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank is not within {rel_tol} of its fixed point after {max_iter} steps")
    return ranks.select("library", "score")


def connected_owner_clusters(owner_content: DataFrame) -> DataFrame:
    """Owners linked through shared contents, grouped into connected components.

    ``owner_content`` holds ``owner_login, content_key`` ties.  Each owner of a content is linked with
    its smallest login, so no owner pairs are listed, and contents of one owner link nobody.
    Returns ``owner_login, cluster, cluster_size`` for owners with at least one link; a cluster goes
    by its smallest login.
    """
    ties = stored(owner_content.select("owner_login", "content_key").distinct(), "owner-contents")
    shared = ties.groupBy("content_key").agg(F.min("owner_login").alias("first"), F.max("owner_login").alias("last"))
    links = ties.join(shared.where(F.col("first") != F.col("last")), "content_key").select(
        F.col("owner_login").alias("src"), F.col("first").alias("dst"))
    owners = connected_components(links).withColumnRenamed("node", "owner_login")
    clusters = owners.groupBy("root").agg(F.min("owner_login").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    return owners.join(clusters, "root").select("owner_login", "cluster", "cluster_size")
