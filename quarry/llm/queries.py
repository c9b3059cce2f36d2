"""The operators applied to whole tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns one row for each row
of ``documents`` unless it says otherwise.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.benchmark_overlap import find_benchmark_items
from quarry.llm.compression_quality import quality_scores
from quarry.llm.embedding_duplicates import embedding_duplicates
from quarry.llm.fill_in_middle import fill_in_middle, restore, with_digests
from quarry.llm.filter_audit import audit_filters
from quarry.llm.language_mixture import SAMPLE_PER_LANGUAGE, LanguageModel, fit_languages, identify_languages
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.rule_votes import judge_texts
from quarry.llm.samples import fold, labelled_texts
from quarry.llm.secrets import find_secrets
from quarry.llm.source_mix import mix_sources
from quarry.llm.surrogates import replace_personal_data
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.toxicity import toxicity_scores
from quarry.operators.staging import Stage

END_OF_DOCUMENT = 1
# Micro-batches in which streams read a table, however many files it has.
STREAM_BATCHES = 4
# Score from which a document counts as having the label.
POSITIVE = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _predictions(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), (fold("id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= POSITIVE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three of four folds of ``labels.toxic``."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    return _predictions(toxicity_scores(docs, docs, labels), 4, 2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from four of five folds of ``labels.quality``."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return _predictions(quality_scores(docs, docs, labels), 5, 0)


def language_model(docs: DataFrame) -> LanguageModel:
    """Trigram models of the languages in ``docs``, learnt from three of four folds."""
    known = docs.where(fold("doc_id", 4) != 2)
    sample = labelled_texts(known, known, "lang", SAMPLE_PER_LANGUAGE)
    return fit_languages(Stage(docs.sparkSession, "language-sample").write(sample))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document and its share of the words."""
    docs = table(spark, tables_dir, "documents")
    found = identify_languages(docs, language_model(docs))
    return found.select(F.col("id").alias("doc_id"), (fold("id", 4) == 2).alias("held_out"),
                        F.col("language").alias("lang_pred"), F.col("share").alias("score"), "mixture")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    found = near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4)
    return found.withColumnRenamed("id", "doc_id")


def word_tokenizer() -> str:
    """Content of the lower-casing word tokenizer in the folder ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in freshly written token files."""
    folder = f"{Stage(spark, 'token-files').root}"
    write_token_files(table(spark, tables_dir, "documents"), folder, word_tokenizer(), END_OF_DOCUMENT)
    return read_token_files(spark, folder).withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        found = find_secrets(table(spark, tables_dir, "documents"), f.read())
    return found.withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix_sources(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by weighed rule votes, after two fixed limits on length and repetition."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = judge_texts(table(spark, tables_dir, "documents")).withColumn("base_failed", failed)
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & (F.col("good") >= 0.5)).alias("kept"), "good")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    found = find_benchmark_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data.

    The environment variable ``SURROGATE_KEY`` holds the secret key.  Without
    it each run draws a new one, and surrogates differ from run to run.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return replace_personal_data(table(spark, tables_dir, "documents"), key).withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosines reach 0.93."""
    return embedding_duplicates(table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def documents_filled_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and digest of every rearranged document, and the digest of the text restored from it."""
    rearranged = with_digests(fill_in_middle(table(spark, tables_dir, "documents")), "output_sha256")
    restored = with_digests(restore(rearranged), "restored_sha256")
    facts = ["id", "n", "form", "prefix_chars", "middle_chars"]
    return (restored.where("output_sha256 is not null or restored_sha256 is not null").groupBy("row", *facts)
            .agg(F.max("output_sha256").alias("output_sha256"), F.max("restored_sha256").alias("restored_sha256"))
            .drop("row").withColumnRenamed("id", "doc_id"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source of ``documents``, for every order of the filters."""
    docs = table(spark, tables_dir, "documents")
    files = math.ceil(len(docs.inputFiles()) / STREAM_BATCHES)
    # A pattern, since a stream takes a table that is a single file only by pattern.
    stream = (spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", max(files, 1))
              .parquet(f"{tables_dir}/documents{{.parquet}}"))
    return audit_filters(stream, table(spark, tables_dir, "labels"), docs.count())
