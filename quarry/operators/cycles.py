"""Groups of vertices that lie on circles: strongly connected components of more than one vertex.

Vertices get distinct numbers in random order.  Each vertex looks for the
smallest number among all vertices that lead to it, and among all that it
leads to.  Two vertices of one group always find the same two numbers, so an
edge whose ends disagree lies on no circle and is dropped.  Where both
numbers are the same, that vertex lies before and behind: all such vertices
are its group, and they leave the graph.  What remains is searched again.

The search passes numbers along edges and then jumps: a vertex also takes what
the vertex that it found has found.  As the order is random, the stretch
seen grows by a factor each round, so long circles and chains take few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import ROLLING, numbered, shuffled, simple_pairs
from quarry.operators.staging import Stage


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges whose source is led to and whose target leads on; others lie on no circle."""
    return (edges.join(shuffled(edges.select(F.col("dst").alias("src"))), "src", "left_semi")
            .join(shuffled(edges.select(F.col("src").alias("dst"))), "dst", "left_semi").select("src", "dst"))


def _extremes(edges: DataFrame, rounds: Stage) -> DataFrame:
    """``vertex, before, behind``: smallest vertex that leads to each vertex, and that each leads to."""
    ends = edges.select(F.col("src").alias("vertex")).union(edges.select(F.col("dst").alias("vertex"))).distinct()
    found = rounds.write(ends.withColumn("before", F.col("vertex")).withColumn("behind", F.col("vertex"))
                         .withColumn("moved", F.lit(True)), keep=ROLLING)
    while True:
        came = (edges.join(shuffled(found.select(F.col("vertex").alias("src"), "before")), "src")
                .groupBy(F.col("dst").alias("vertex")).agg(F.min("before").alias("_before")))
        went = (edges.join(shuffled(found.select(F.col("vertex").alias("dst"), "behind")), "dst")
                .groupBy(F.col("src").alias("vertex")).agg(F.min("behind").alias("_behind")))
        jump_before = found.select(F.col("vertex").alias("before"), F.col("before").alias("_far_before"))
        jump_behind = found.select(F.col("vertex").alias("behind"), F.col("behind").alias("_far_behind"))
        before, behind = F.least("_far_before", "_before"), F.least("_far_behind", "_behind")
        found = rounds.write(
            found.join(shuffled(jump_before), "before").join(shuffled(jump_behind), "behind")
            .join(shuffled(came), "vertex", "left").join(shuffled(went), "vertex", "left")
            .select("vertex", before.alias("before"), behind.alias("behind"),
                    ((before < F.col("before")) | (behind < F.col("behind"))).alias("moved")), keep=ROLLING)
        if found.where("moved").isEmpty():
            return found.drop("moved")


def cycle_groups(edges: DataFrame) -> DataFrame:
    """``vertex, cycle_group, size, inner_edges`` for every vertex on a circle of ``src, dst``.

    ``cycle_group`` is the group's smallest vertex by bytes, ``inner_edges``
    counts the distinct edges within the group.  Edges from a vertex to itself
    are ignored.
    """
    stage, rounds = Stage(edges.sparkSession, "cycles"), Stage(edges.sparkSession, "cycles-rounds")
    numbers, pairs = numbered(simple_pairs(edges), stage)
    left = stage.write(_trimmed(_trimmed(pairs)))
    members = edges.sparkSession.createDataFrame([], "vertex bigint, root bigint")
    while not left.isEmpty():
        found = stage.write(_extremes(left, rounds))
        members = members.unionByName(found.where("before = behind").select("vertex", F.col("before").alias("root")))
        seen = found.where("before != behind")
        ends = (left.join(shuffled(seen.select(F.col("vertex").alias("src"), "before", "behind")), "src")
                .join(shuffled(seen.select(F.col("vertex").alias("dst"), F.col("before").alias("_b"), F.col("behind").alias("_e"))), "dst"))
        left = stage.write(_trimmed(stage.write(ends.where("before = _b AND behind = _e").select("src", "dst"))))

    members = stage.write(members)
    inner = (pairs.join(members.select(F.col("vertex").alias("src"), "root"), "src")
             .join(members.select(F.col("vertex").alias("dst"), F.col("root").alias("_root")), "dst")
             .where("root = _root").groupBy("root").agg(F.count("*").alias("inner_edges")))
    named = members.join(numbers.withColumnRenamed("vertex", "name"), F.col("vertex") == F.col("number")).select("root", "name")
    groups = named.groupBy("root").agg(F.min("name").alias("cycle_group"), F.count("*").alias("size")).join(inner, "root")
    return named.join(groups, "root").select(F.col("name").alias("vertex"), "cycle_group", "size", "inner_edges")
