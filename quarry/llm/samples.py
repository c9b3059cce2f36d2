"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The fold ``0 .. folds - 1`` of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, *,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``label, text`` of at most ``most`` documents for each value of ``label`` in ``labels``.

    The choice depends only on the ids.  Rows without an id, a label or a
    text are left out; an id with several labels counts for each.
    """
    order = F.xxhash64("id", F.lit(11))
    named = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.col(label).alias("label")))
    counts = named.groupBy("label").agg(F.count("*").alias("_n"))
    # The hash thins each label to about twice the bound before the exact cut.  The counts have one row
    # for each label, of which a model holds far larger tables, so they are sent to where the rows are.
    thinned = (named.join(F.broadcast(counts), "label")
               .where(F.pmod(order, F.lit(1 << 30)) * F.col("_n") <= F.lit(float((1 << 31) * most))).drop("_n").distinct())
    place = F.row_number().over(Window.partitionBy("label").orderBy(order, "id"))
    chosen = thinned.withColumn("_place", place).where(F.col("_place") <= most).select("id", "label")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "id").select("label", "text")
