"""From raw documents to token files, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``
and works on all documents that the stage before it kept.  All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.benchmark_overlap import without_benchmark_items
from quarry.llm.language_mixture import with_known_language
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.source_mix import mix_sources
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.operators.staging import Stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text has no letters, and so no language."""
    return with_known_language(docs, queries.language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies.

    Rows are told apart by a number of their own, as different texts can share an id.
    """
    numbered = Stage(spark, "numbered").write(docs.withColumn("_row", F.monotonically_increasing_id()))
    kept = near_duplicates(numbered, "_row", shingle_words=5).where("kept").select(F.col("id").alias("_kept"))
    return numbered.join(kept, F.col("_row") == F.col("_kept")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_items(docs, queries.table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents as the mix of sources takes them, to the nearest whole document."""
    mix = mix_sources(docs).groupBy(F.col("id").alias("_id")).agg(
        F.round(F.sum("taken") / F.nullif(F.sum("size"), F.lit(0))).cast("int").alias("_times"))
    return (docs.join(mix.where("_times > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_times", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the remaining documents, and where each document lies in them."""
    folder = Stage(spark, "token-files").root
    write_token_files(docs, folder, queries.word_tokenizer(), queries.END_OF_DOCUMENT)
    return read_token_files(spark, folder).withColumnRenamed("id", "doc_id")


STAGES = [
    ("languages", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark-leaks", drop_benchmark_leaks),
    ("source-mix", mix_to_weights),
    ("token-files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read back."""
    docs = queries.table(spark, tables_dir, "documents")
    written = Stage(spark, "corpus")
    for _, stage in STAGES[:-1]:
        docs = written.write(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
