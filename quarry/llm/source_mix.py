"""Mix sources to target weights by a low-discrepancy schedule.

The texts of every source, shuffled by a hash, form one stream of words that is
cut into blocks of equal length, shorter ones for small sources so that these
can meet their targets too.  The mix is a sequence of slots of one block each.  Slot ``i`` takes its source from the point ``i * golden ratio`` (modulo
1) on the sources' cumulative shares, so every stretch of the mix holds each
source close to its share.  The slots of a source, numbered in order, take its
blocks in turn and begin again after the last.

No source is handled in one piece: running totals and slot numbers are summed
over small ranges first, and then over the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.staging import Stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 256
# Blocks that a source has at least, if it has as many words.
LEAST_BLOCKS = 16
# Ranges of each source's shuffled documents, and slots in each range of the schedule.
RANGES = 4096
SLOTS_PER_RANGE = 4096
# Intervals of the unit line by which slots find their source.
INTERVALS = 1024
GOLDEN = 0.6180339887498949


def _running(rows: DataFrame, within: list[str], part: str, order: list[Column], amount: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over earlier rows of the same ``within``.

    ``part`` is a column that ascends with ``order`` and cuts each group into ranges.
    """
    parts = rows.groupBy(*within, part).agg(F.sum(amount).alias("_sum"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*(F.col(c).alias(f"_{c}") for c in [*within, part]), F.coalesce(
        F.sum("_sum").over(earlier.partitionBy(*within).orderBy(part)), F.lit(0)).alias("_start"))
    here = F.coalesce(F.sum(amount).over(earlier.partitionBy(*within, part).orderBy(*order)), F.lit(0))
    same = F.lit(True)
    for c in [*within, part]:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (rows.withColumn("_here", here).join(starts, same)
            .withColumn("before", F.col("_start") + F.col("_here")).select(*rows.columns, "before"))


def _blocks() -> Column:
    """Number of blocks of a source of ``source_size`` words."""
    return F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.least(F.col("source_size"), F.lit(LEAST_BLOCKS)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in order of their names, null last, weigh ``WEIGHTS`` in turn and
    share the total by weight.  A target stops at ``MOST_REPEATS`` times the
    source's size, and the excess goes to the others by weight.  Filling all
    targets at one rate per weight, sources stop in order of their limit per
    weight, so one pass in that order finds the final rate.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in WEIGHTS)),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1)
    full = F.col("source_size") * float(MOST_REPEATS)
    by_limit = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    going = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The rate if this source and all with a higher limit were still below their limits.
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(stopped), F.lit(0.0)))
            / F.sum("weight").over(going))
    held = F.when(F.col("_rate") * F.col("weight") <= full, F.col("_rate"))  # the first such rate is final
    return (sizes.withColumn("weight", weight).withColumn("_rate", rate).withColumn("_held", held)
            .withColumn("_final", F.first("_held", ignorenulls=True).over(everything))
            .select("source", "source_size",
                    F.when(full <= F.col("_final") * F.col("weight"), full)
                    .otherwise(F.col("_final") * F.col("weight")).alias("target")))


def schedule(targets: DataFrame) -> DataFrame:
    """``slot, source, block``: the blocks of the mix in order.

    ``targets`` has ``source, source_size, target``; block ``b`` of a source is
    the ``b``-th of its equal parts.
    """
    spark = targets.sparkSession
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = _blocks()
    # Shares count blocks, whose length differs between sources.
    wanted = F.col("target") * blocks / F.col("source_size")
    lines = (targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("_wanted", wanted)
             .withColumn("_all", F.sum("_wanted").over(everything))
             .withColumn("_end", F.sum("_wanted").over(by_name) / F.col("_all"))
             .withColumn("_begin", F.col("_end") - F.col("_wanted") / F.col("_all"))
             .withColumn("_end", F.when(F.row_number().over(by_name) == F.count("*").over(everything), 2.0).otherwise(F.col("_end"))))
    lines = lines.withColumn("_begin", F.coalesce(F.lag("_end").over(by_name), F.lit(0.0)))
    lines = Stage(spark, "mix-shares").write(lines)
    slots = lines.agg(F.coalesce(F.round(F.max("_all")), F.lit(0)).cast("bigint")).first()[0]
    pieces = lines.withColumn("_interval", F.explode(F.sequence(
        F.floor(F.col("_begin") * INTERVALS), F.least(F.floor(F.col("_end") * INTERVALS), F.lit(INTERVALS - 1)))))
    point = F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN)
    drawn = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("_point", point)
             .withColumn("_interval", F.floor(F.col("_point") * INTERVALS)).join(pieces, "_interval")
             .where((F.col("_point") >= F.col("_begin")) & (F.col("_point") < F.col("_end")))
             .select("slot", "source", "blocks", F.floor(F.col("slot") / SLOTS_PER_RANGE).alias("_range"), F.lit(1).alias("_one")))
    numbered = _running(drawn, ["source"], "_range", [F.col("slot")], "_one")
    # A source at its limit can be drawn once too often; its blocks are used up by then.
    numbered = numbered.where(F.col("before") < MOST_REPEATS * F.col("blocks"))
    return numbered.select("slot", "source", F.pmod("before", "blocks").alias("block"))


def mix_sources(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """``id, size, source_size, target, taken`` for each row of ``docs``.

    Sizes count words; a null or empty text has none and is never taken.
    ``taken`` is how many words of the text the mix takes, repeats counted:
    at most ``MOST_REPEATS`` times its size.  Rows that repeat are separate
    texts.  The result depends only on the rows, not on their order.
    """
    spark = docs.sparkSession
    shuffled = F.xxhash64("id", F.lit(5))
    sized = Stage(spark, "mix-sizes").write(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                    F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
        .withColumn("order", shuffled).withColumn("range", F.floor(F.shiftrightunsigned("order", 1) / float((1 << 63) / RANGES))))
    targets = Stage(spark, "mix-targets").write(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    uses = schedule(targets).groupBy("source", "block").agg(F.count("*").alias("uses"))

    placed = _running(sized, ["source"], "range", [F.col("order"), F.col("id"), F.col("size")], "size")
    known = placed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    known = Stage(spark, "mix-placed").write(known.withColumn("row", F.monotonically_increasing_id()))
    blocks = _blocks()
    edge = lambda b: F.floor(b * F.col("source_size") / blocks)  # first word of a block
    touched = (known.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.greatest(F.floor(F.col("before") * blocks / F.col("source_size")) - 1, F.lit(0)),
        F.least(F.floor((F.col("before") + F.col("size")) * blocks / F.col("source_size")) + 1, blocks - 1))))
        .withColumn("_words", F.least(F.col("before") + F.col("size"), edge(F.col("block") + 1))
                    - F.greatest(F.col("before"), edge(F.col("block")))).where("_words > 0"))
    taken = (touched.alias("t").join(uses.alias("u"), F.col("t.source").eqNullSafe(F.col("u.source"))
                                     & (F.col("t.block") == F.col("u.block")))
             .groupBy("t.row").agg(F.sum(F.col("t._words") * F.col("u.uses")).alias("taken")))
    return (known.join(taken, "row", "left")
            .select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))
