"""Connected components of a distributed graph, and hashtag clusters built on it.

Components use the alternating large-star / small-star edge rewriting of
Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014): each
round is a pair of group-bys and joins over the edge list, the number of
rounds grows with the logarithm of the graph size rather than its diameter,
and at the fixed point every node points straight at the smallest node of its
component. Each round's edges are checkpointed to the session's checkpoint
folder, so lineage stays short and a lost executor recomputes one round only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.hashtags import post_tags


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges as (u, v) with u > v, self loops and repeats removed."""
    return (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(mins, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("src"), F.col("m").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("u").agg(F.min("v").alias("m"))
    joined = e.join(mins, "u")
    moved = joined.where(F.col("v") != F.col("m")).select(
        F.col("v").alias("src"), F.col("m").alias("dst"))
    centre = mins.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(centre)


def _summary(e: DataFrame):
    """Count and hash sum of an edge table: equal for equal sets of edges."""
    return e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, nodes: DataFrame = None,
                         max_rounds: int = 200) -> DataFrame:
    """(node, component) for an undirected graph given as (src, dst) edges.

    ``component`` is the smallest node of the component. Nodes listed in
    ``nodes`` (column ``node``) without edges form their own component.
    """
    e = _oriented(edges).checkpoint()
    before = _summary(e)
    for _ in range(max_rounds):
        e = _oriented(_small_star(_oriented(_large_star(e)))).checkpoint()
        after = _summary(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    linked = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = e.select(F.col("v").alias("node")).distinct().withColumn(
        "component", F.col("node"))
    labelled = linked.unionByName(centres)
    if nodes is not None:
        alone = nodes.select("node").distinct().join(labelled, "node", "left_anti")
        labelled = labelled.unionByName(alone.withColumn("component", F.col("node")))
    return labelled.groupBy("node").agg(F.min("component").alias("component"))


def hashtag_clusters(posts: DataFrame) -> DataFrame:
    """(tag, cluster, size): tags linked by sharing a post, grouped into components.

    Each post links its tags to its smallest tag (a star), which connects the
    same tags as linking every pair while emitting one edge per tag.
    ``cluster`` is the component's smallest tag by code point and ``size`` the
    number of tags in it.
    """
    tags = posts.select(F.array_sort(post_tags(F.col("hashtags"))).alias("tags"))
    # a tag's link to itself keeps tags that never share a post in the one edge table
    edges = (tags.select(F.get("tags", F.lit(0)).alias("dst"), F.explode("tags").alias("src"))
             .distinct().checkpoint())
    comps = connected_components(edges, edges.select(F.col("src").alias("node")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("tag"), F.col("component").alias("cluster"), "size"))
