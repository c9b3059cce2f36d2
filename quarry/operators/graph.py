"""Iterative graph algorithms over edge DataFrames (``src``, ``dst`` strings).

Every iteration is a join of the edge list with a per-vertex table followed
by an aggregate, so each round is one or two shuffles.  Each round's table is
written below the session's checkpoint folder and read back
(``quarry.operators.staging``), which keeps plans short, keeps size
estimates honest, and lets a lost executor be recovered from the last round
rather than from the input.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.staging import Stage
from quarry.operators.text import top_per_group

DAMPING = 0.85
ROLLING = 3
# Rounds run between two materialisations and convergence checks.
CHECK_EVERY = 8
# Vertices farthest behind a hub that are searched from first.
FARTHEST = 16


def simple_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` pairs without self-loops."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def vertices_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("src").alias("vertex")).union(pairs.select(F.col("dst").alias("vertex"))).distinct()


def shuffled(table: DataFrame) -> DataFrame:
    """``table``, to be joined by a shuffle and never by a copy sent through the driver to all tasks.

    For tables that grow with the graph: their files are so much smaller than
    their rows in memory that Spark would take them for small.
    """
    return table.hint("merge")


def numbered(pairs: DataFrame, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """``vertex, number`` in random but repeatable order, and ``src, dst`` by number."""
    numbers = stage.write(vertices_of(pairs).withColumn("_h", F.xxhash64("vertex", F.lit(3))).repartition("_h")
                          .sortWithinPartitions("_h", "vertex").select("vertex", F.monotonically_increasing_id().alias("number")))
    return numbers, stage.write(
        pairs.join(shuffled(numbers.select(F.col("vertex").alias("src"), F.col("number").alias("_src"))), "src")
        .join(shuffled(numbers.select(F.col("vertex").alias("dst"), F.col("number").alias("_dst"))), "dst")
        .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-13) -> DataFrame:
    """``vertex, rank`` with teleport ``1 - damping`` and dangling mass spread evenly.

    Teleport and dangling mass are both uniform, so the rank vector is
    proportional to ``x = 1 + damping * M x`` (``M`` the column-stochastic link
    matrix), and ``rank = x / sum(x)``.  ``x`` is a sum of walks of growing
    length: on an acyclic citation graph it becomes exact once walks exceed
    the longest chain, and on cycles it converges geometrically.  Iteration
    stops when no vertex moves by more than ``tol`` relative in one round;
    the table is materialised and tested every ``CHECK_EVERY`` rounds.  Walks
    longer than ``k`` links hold at most ``damping ** k`` of all rank, so the
    loop also ends, converged, once that falls below ``tol``.
    """
    fixed, rounds = Stage(edges.sparkSession, "pagerank"), Stage(edges.sparkSession, "pagerank-rounds")
    pairs = simple_pairs(edges)
    verts = fixed.write(vertices_of(pairs))
    out_deg = pairs.groupBy("src").agg(F.count("*").alias("_out"))
    links = fixed.write(pairs.join(out_deg, "src").select("src", "dst", (damping / F.col("_out")).alias("_w")))
    x = verts.withColumn("x", F.lit(1.0))
    enough = math.ceil(math.log(tol) / math.log(damping) / CHECK_EVERY) * CHECK_EVERY
    for i in range(1, enough + 1):
        contrib = (links.join(x.withColumnRenamed("vertex", "src"), "src")
                   .groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("_w") * F.col("x")).alias("_c")))
        new = (verts.join(contrib, "vertex", "left")
               .select("vertex", (1.0 + F.coalesce("_c", F.lit(0.0))).alias("x")))
        if i % CHECK_EVERY:
            x = new
            continue
        new = rounds.write(new.join(x.withColumnRenamed("x", "_old"), "vertex")
                           .withColumn("_moved", F.abs(F.col("x") - F.col("_old")) > tol * F.col("x"))
                           .drop("_old"), keep=ROLLING)
        moved = new.where("_moved").limit(1).count()
        x = new.drop("_moved")
        if moved == 0:
            break
    total = x.agg(F.sum("x").alias("_t"))
    return x.select("vertex", (F.col("x") / total.scalar()).alias("rank"))


def _normalised(scores: DataFrame) -> DataFrame:
    totals = scores.agg(F.sum("hub").alias("_h"), F.sum("authority").alias("_a"))
    return scores.select("vertex", (F.col("hub") / totals.select("_h").scalar()).alias("hub"),
                         (F.col("authority") / totals.select("_a").scalar()).alias("authority"))


def hits(edges: DataFrame, iterations: int = 1000, tol: float = 1e-12) -> DataFrame:
    """``vertex, hub, authority``: HITS scores, each vector normalised to sum 1.

    Authority of ``v`` sums the hub scores of vertices citing it; hub of ``u``
    sums the authority scores of what it cites.  Repeated citations and
    self-citations are ignored.  Rounds run unnormalised between
    materialisations (every ``CHECK_EVERY`` rounds), where both vectors are
    scaled to sum 1 and compared with the previous materialised round.
    Scores that still move by ``tol`` after ``iterations`` rounds raise an error.
    """
    fixed, rounds = Stage(edges.sparkSession, "hits"), Stage(edges.sparkSession, "hits-rounds")
    pairs = fixed.write(simple_pairs(edges))
    verts = fixed.write(vertices_of(pairs))
    scores = verts.select("vertex", F.lit(1.0).alias("hub"), F.lit(1.0).alias("authority"))
    checked = _normalised(scores)
    for i in range(1, iterations + 1):
        auth = (pairs.join(scores.select(F.col("vertex").alias("src"), "hub"), "src")
                .groupBy(F.col("dst").alias("vertex")).agg(F.sum("hub").alias("authority")))
        hub = (pairs.join(auth.select(F.col("vertex").alias("dst"), "authority"), "dst")
               .groupBy(F.col("src").alias("vertex")).agg(F.sum("authority").alias("hub")))
        scores = (verts.join(hub, "vertex", "left").join(auth, "vertex", "left")
                  .select("vertex", F.coalesce("hub", F.lit(0.0)).alias("hub"),
                          F.coalesce("authority", F.lit(0.0)).alias("authority")))
        if i % CHECK_EVERY and i < iterations:
            continue
        scores = _normalised(rounds.write(scores, keep=ROLLING))
        delta = (scores.join(checked.select("vertex", F.col("hub").alias("_h"), F.col("authority").alias("_a")),
                             "vertex")
                 .agg(F.max(F.greatest(F.abs(F.col("hub") - F.col("_h")),
                                       F.abs(F.col("authority") - F.col("_a"))))).first()[0])
        checked = scores
        if delta is None or delta < tol:
            return checked.select("vertex", "hub", "authority")
    raise RuntimeError(f"scores still move by {delta} after {iterations} rounds")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _roots(parents: DataFrame) -> DataFrame:
    """``vertex, label`` where ``label`` is the last vertex on the way along ``parents`` (``vertex, label``).

    Each round doubles the steps that a vertex has gone.
    """
    rounds = Stage(parents.sparkSession, "components-rounds")
    found = rounds.write(parents, keep=ROLLING)
    while True:
        ahead = found.where("vertex != label").select(F.col("vertex").alias("label"), F.col("label").alias("_next"))
        step = rounds.write(found.join(ahead, "label", "left").select(
            "vertex", F.coalesce("_next", "label").alias("label"), F.col("_next").isNotNull().alias("_moved")), keep=ROLLING)
        found = step.select("vertex", "label")
        if step.where("_moved").isEmpty():
            return found


def component_labels(edges: DataFrame) -> DataFrame:
    """``vertex, label`` for every end of an edge ``src, dst``; ``label`` is the
    smallest vertex that an undirected path reaches.

    Every vertex points to the smallest of itself and its neighbours, which
    makes trees whose roots are their smallest vertices.  Each tree then becomes
    one vertex, and only edges between different trees go on.  As each tree has
    at least two vertices, what is left at least halves each time, and all
    rounds together cost little more than the first.
    """
    stage = Stage(edges.sparkSession, "components")
    left, trees = stage.write(edges.select("src", "dst").distinct()), []
    while not trees or not left.isEmpty():
        trees.append(_roots(_both_ways(left).groupBy(F.col("src").alias("vertex"))
                            .agg(F.min(F.least("src", "dst")).alias("label"))))
        ends = (left.join(trees[-1].select(F.col("vertex").alias("src"), F.col("label").alias("_a")), "src")
                .join(trees[-1].select(F.col("vertex").alias("dst"), F.col("label").alias("_b")), "dst"))
        left = stage.write(ends.where("_a != _b").select(F.least("_a", "_b").alias("src"), F.greatest("_a", "_b").alias("dst"))
                           .distinct())
    labels = trees.pop()
    while trees:
        further = labels.select(F.col("vertex").alias("label"), F.col("label").alias("_root"))
        labels = trees.pop().join(further, "label", "left").select("vertex", F.coalesce("_root", "label").alias("label"))
    return stage.write(labels)


def weak_components(edges: DataFrame) -> DataFrame:
    """``vertex, component, size``; ``component`` is the smallest vertex (by bytes)."""
    labels = Stage(edges.sparkSession, "component-labels").write(component_labels(edges))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("vertex", F.col("label").alias("component"), "size")


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """``vertex, direct, within_two`` for every vertex with an out-edge.

    ``direct`` counts distinct cited vertices other than itself;
    ``within_two`` adds those reached through one intermediate vertex.
    """
    pairs = Stage(edges.sparkSession, "two-hop").write(edges.select("src", "dst").distinct())
    sources = pairs.select(F.col("src").alias("vertex")).distinct()
    second = (pairs.join(pairs.select(F.col("src").alias("dst"), F.col("dst").alias("_far")), "dst")
              .select("src", F.col("_far").alias("dst")))
    reached = pairs.union(second).where(F.col("src") != F.col("dst")).distinct()
    direct = pairs.where(F.col("src") != F.col("dst")).groupBy(F.col("src").alias("vertex")).agg(
        F.count("*").alias("direct"))
    within = reached.groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("within_two"))
    return (sources.join(direct, "vertex", "left").join(within, "vertex", "left")
            .select("vertex", F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
                    F.coalesce("within_two", F.lit(0)).cast("bigint").alias("within_two")))


def _search(starts: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """``graph, origin, vertex, d``: what each of ``starts`` (``graph, origin``) reaches, and in how many steps.

    ``edges`` (``graph, src, dst``) may hold several graphs, which are searched
    at once.  Every origin reaches itself in 0 steps.  Each round extends the
    newest rows by one edge and writes only what was not reached before.
    """
    rounds = Stage(edges.sparkSession, name)
    newest = rounds.write(starts.select("graph", "origin", F.col("origin").alias("vertex"), F.lit(0).alias("d")))
    for steps in itertools.count(1):
        reached = rounds.all_written(newest.schema)
        if newest.isEmpty():
            return reached
        further = (newest.join(shuffled(edges.withColumnRenamed("src", "vertex")), ["graph", "vertex"])
                   .select("graph", "origin", F.col("dst").alias("vertex")).distinct())
        newest = rounds.write(further.join(shuffled(reached), ["graph", "origin", "vertex"], "left_anti")
                              .withColumn("d", F.lit(steps)))


def _in_graph(name: str, table: DataFrame) -> DataFrame:
    return table.select(F.lit(name).alias("graph"), "*")


def _hubs(pairs: DataFrame) -> DataFrame:
    """``hub``: per connected part, the vertex with the most ways through it; none where no vertex has any."""
    ways = (pairs.groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("_out"))
            .join(shuffled(pairs.groupBy(F.col("dst").alias("vertex")).agg(F.count("*").alias("_in"))), "vertex"))
    return (ways.join(shuffled(component_labels(pairs)), "vertex").groupBy("label")
            .agg(F.max(F.struct(F.col("_out") * F.col("_in"), "vertex")).getField("vertex").alias("hub")))


def _farthest_from(places: DataFrame, back: DataFrame) -> DataFrame:
    """``vertex, far``: steps to the farthest vertex behind the hub, for each vertex before it.

    ``places`` has ``vertex, hub, before, behind``: steps to the hub and from
    it, NULL without a way.  ``back`` has all edges reversed.

    The way over the hub is a way, so a vertex has at most ``before + behind``
    steps to another one.  Searches go back from the vertices farthest behind
    the hub.  A vertex is settled once it has found one that is at least as far
    as all others can be, which nearly all do at once.  If few are left, the
    search goes ahead from these.
    """
    stage = Stage(places.sparkSession, "farthest")
    origins = places.where("before IS NOT NULL").select("vertex", "hub", "before", F.col("before").alias("far"))
    waiting = places.where("behind IS NOT NULL").select("vertex", "hub", "behind")
    ends = stage.write(top_per_group(waiting, ["hub"], FARTHEST, [F.col("behind").desc(), F.col("vertex")]).drop("rank"))
    while True:
        found = _search(_in_graph("back", ends.select(F.col("vertex").alias("origin"))), back, "farthest-back")
        found = found.groupBy("vertex").agg(F.max("d").alias("_far"))
        origins = stage.write(origins.join(shuffled(found), "vertex", "left")
                              .select("vertex", "hub", "before", F.greatest("far", "_far").alias("far")))
        waiting = stage.write(waiting.join(shuffled(ends.select("vertex")), "vertex", "left_anti"))
        most = waiting.groupBy("hub").agg(F.max("behind").alias("_most"))
        unsettled = stage.write(origins.join(most, "hub").where("far < before + _most"))
        left = unsettled.count()
        if not left:
            return origins.select("vertex", "far")
        ends = stage.write(waiting.join(most, "hub").where("behind = _most").drop("_most")
                           .join(unsettled.select("hub").distinct(), "hub", "left_semi"))
        if left <= ends.count():
            ahead = _in_graph("ahead", back.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            found = _search(_in_graph("ahead", unsettled.select(F.col("vertex").alias("origin"))), ahead, "farthest-ahead")
            found = found.groupBy(F.col("origin").alias("vertex")).agg(F.max("d").alias("_far"))
            return origins.join(shuffled(found), "vertex", "left").select("vertex", F.greatest("far", "_far").alias("far"))


def descendant_counts(edges: DataFrame) -> DataFrame:
    """``vertex, reach, depth``: vertices reachable by directed paths, and the
    largest shortest-path distance among them.

    Pairs of a vertex and one that it reaches grow with the square of the
    graph, but most of them lead over a hub.  All vertices before a hub reach
    all behind it, so these pairs are counted without being listed.  The others
    are listed by a search from every vertex at once:

    * What lies behind the hub leads to nothing else.  So a vertex before the
      hub reaches the rest by edges that end elsewhere.
    * What doesn't lead to the hub leads to nothing before it.  So all that it
      reaches is reached by edges that start elsewhere.
    """
    stage = Stage(edges.sparkSession, "descendants")
    numbers, pairs = numbered(stage.write(simple_pairs(edges)), stage)
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    hubs = stage.write(_hubs(pairs))
    both = stage.write(_in_graph("ahead", pairs).union(_in_graph("back", back)))
    near = _search(_in_graph("ahead", hubs).union(_in_graph("back", hubs)).withColumnRenamed("hub", "origin"),
                   both, "descendants-hubs")
    places = stage.write(near.groupBy("vertex").agg(
        F.max("origin").alias("hub"), F.max(F.when(F.col("graph") == "back", F.col("d"))).alias("before"),
        F.max(F.when(F.col("graph") == "ahead", F.col("d"))).alias("behind")))

    before, behind = (places.where(f"{side} IS NOT NULL").select("vertex") for side in ("before", "behind"))
    rest = pairs.join(shuffled(behind.withColumnRenamed("vertex", "dst")), "dst", "left_anti").select("src", "dst")
    apart = pairs.join(shuffled(before.withColumnRenamed("vertex", "src")), "src", "left_anti").select("src", "dst")
    listed = stage.write(_in_graph("rest", rest).union(_in_graph("apart", apart)))
    sources = listed.select("graph", F.col("src").alias("origin")).distinct()
    starts = (sources.where("graph = 'apart'").union(
        sources.where("graph = 'rest'").join(shuffled(before.withColumnRenamed("vertex", "origin")), "origin", "left_semi")
        .select("graph", "origin")))
    others = (_search(starts, listed, "descendants-listed").where("d > 0").groupBy(F.col("origin").alias("vertex"))
              .agg(F.count("*").alias("_others"), F.max("d").alias("_depth")))

    sizes = places.where("behind IS NOT NULL").groupBy("hub").agg(F.count("*").alias("_size"))
    over = (places.where("before IS NOT NULL").join(shuffled(sizes), "hub")
            .join(shuffled(_farthest_from(places, both.where("graph = 'back'"))), "vertex")
            .select("vertex", "far", (F.col("_size") - F.col("behind").isNotNull().cast("int")).alias("_behind")))
    counts = (numbers.withColumnRenamed("vertex", "name").withColumnRenamed("number", "vertex")
              .join(shuffled(over), "vertex", "left").join(shuffled(others), "vertex", "left")
              .select(F.col("name").alias("vertex"),
                      (F.coalesce("_behind", F.lit(0)) + F.coalesce("_others", F.lit(0))).alias("reach"),
                      F.greatest("far", "_depth").alias("depth")))
    return (vertices_of(edges).join(shuffled(counts), "vertex", "left")
            .select("vertex", F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach"),
                    F.coalesce("depth", F.lit(0)).cast("int").alias("depth")))


def co_citation_pairs(edges: DataFrame, heavy_threshold: int = 1024) -> DataFrame:
    """``a, b, n``: unordered pairs (``a < b``) cited together by ``n >= 2`` patents.

    Enumerating all pairs of every citing patent's set is quadratic in the
    largest set.  Sets are split at ``heavy_threshold``: pairs are enumerated
    only from light sets; a heavy set never expands into its own pairs.

    * A pair that some light set contains is enumerated from the light sets
      (``n_light``), and the heavy sets containing both ends are counted by
      joining the pair to heavy memberships on each end (``n_heavy``).
    * A pair in no light set needs two heavy sets: it lies in the
      intersection of two heavy sets, which a join of heavy memberships on the
      cited patent produces, and only such pairs are expanded.
    """
    fixed = Stage(edges.sparkSession, "co-citation")
    cited = fixed.write(simple_pairs(edges).select(F.col("src").alias("s"), F.col("dst").alias("c")))
    # A patent that one other cites is in no pair with two.
    again = cited.groupBy("c").agg(F.count("*").alias("_citing")).where(F.col("_citing") > 1)
    sets = cited.join(again, "c", "left_semi")
    sizes = sets.groupBy("s").agg(F.count("*").alias("_k"))
    tagged = fixed.write(sets.join(sizes, "s").withColumn("_heavy", F.col("_k") > heavy_threshold).drop("_k"))
    light = tagged.where(~F.col("_heavy")).select("s", "c")
    heavy = fixed.write(tagged.where("_heavy").select(F.col("s").alias("h"), "c"))

    light_pairs = (light.join(light.select("s", F.col("c").alias("c2")), "s")
                   .where(F.col("c") < F.col("c2"))
                   .groupBy(F.col("c").alias("a"), F.col("c2").alias("b"))
                   .agg(F.count("*").alias("n_light")))
    light_pairs = fixed.write(light_pairs)

    def heavy_count(pairs: DataFrame) -> DataFrame:
        on_a = pairs.join(heavy.select(F.col("c").alias("a"), "h"), "a")
        both = on_a.join(heavy.select(F.col("c").alias("b"), "h"), ["b", "h"], "left_semi")
        return both.groupBy("a", "b").agg(F.count("*").alias("n_heavy"))

    from_light = (light_pairs.join(heavy_count(light_pairs.select("a", "b")), ["a", "b"], "left")
                  .select("a", "b", (F.col("n_light") + F.coalesce("n_heavy", F.lit(0))).alias("n")))

    shared = (heavy.join(heavy.select(F.col("h").alias("h2"), "c"), "c")
              .where(F.col("h") < F.col("h2")))
    heavy_only = (shared.join(shared.select("h", "h2", F.col("c").alias("c2")), ["h", "h2"])
                  .where(F.col("c") < F.col("c2"))
                  .select(F.col("c").alias("a"), F.col("c2").alias("b")).distinct()
                  .join(light_pairs.select("a", "b"), ["a", "b"], "left_anti"))
    from_heavy = heavy_count(heavy_only).select("a", "b", F.col("n_heavy").alias("n"))

    return (from_light.unionByName(from_heavy).where(F.col("n") >= 2)
            .select("a", "b", F.col("n").cast("bigint").alias("n")))
