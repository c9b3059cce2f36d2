"""An index of word positions, and searches for phrases in it.

The index has one row per word, file and stretch of the file, with the places
where the word stands there.  It is written in the order of words, so a search
reads only the parts of the files that hold its own words.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators.ordered import prefix_sum_in_group

# Most places of a word in one row of the index.
STRETCH = 1 << 14
INDEX_SCHEMA = "word string, file_path string, stretch bigint, places array<struct<at:bigint,line_no:bigint,pos:bigint>>"


def word_places(lines: DataFrame) -> DataFrame:
    """``word, file_path, at, line_no, pos`` for every token.

    ``pos`` counts the tokens of a line and ``at`` those of the whole file, from 1.
    """
    words = lines.select("file_path", "line_no", tokens("line").alias("_words")).withColumn("_n", F.size("_words"))
    placed = prefix_sum_in_group(words, ["file_path"], "line_no", "_n", "_before")
    return (placed.select("file_path", "line_no", "_before", F.posexplode("_words").alias("_k", "word"))
            .select("word", "file_path", (F.col("_before") + F.col("_k") + 1).alias("at"), "line_no",
                    (F.col("_k") + 1).cast("bigint").alias("pos")))


def write_phrase_index(lines: DataFrame, path: str) -> None:
    """Write the index of ``lines`` (``file_path, line_no, line``) as a Parquet table at ``path``.

    The range shuffle also orders by file and stretch, so a very frequent word
    is spread over many tasks and files.
    """
    order = ["word", "file_path", "stretch"]
    (word_places(lines).groupBy("word", "file_path", F.floor(F.col("at") / STRETCH).alias("stretch"))
     .agg(F.collect_list(F.struct("at", "line_no", "pos")).alias("places"))
     .repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path))


def find_phrases(spark: SparkSession, path: str, phrases: Iterable[str]) -> DataFrame:
    """``phrase, file_path, line_no, pos`` of the first token of each occurrence, by the index at ``path``.

    The tokens of a phrase follow one another in a file, across line breaks
    too.  Occurrences may overlap.  A phrase that is listed twice counts once,
    one without tokens is found nowhere.
    """
    asked = (spark.createDataFrame([(p,) for p in sorted(set(phrases))], "phrase string")
             .select("phrase", F.size(tokens("phrase")).alias("_length"), F.posexplode(tokens("phrase")).alias("_k", "word")))
    words = [r.word for r in asked.select("word").distinct().collect()]
    # The phrases are an argument of this function, so they are few enough to send to all tasks.
    places = (spark.read.schema(INDEX_SCHEMA).parquet(path).where(F.col("word").isin(words))
              .join(F.broadcast(asked), "word")
              .select("phrase", "_length", "_k", "file_path", F.inline("places")))
    first = F.col("_k") == 0
    start = ["phrase", "_length", "file_path", "_start"]
    # Few places share a start, so counting before the shuffle would only fill the memory of tasks.
    return (places.withColumn("_start", F.col("at") - F.col("_k")).repartition(*start).groupBy(*start)
            .agg(F.count("*").alias("_found"), F.max(F.when(first, F.col("line_no"))).alias("line_no"),
                 F.max(F.when(first, F.col("pos"))).alias("pos"))
            .where("_found = _length").select("phrase", "file_path", "line_no", "pos"))
