"""Path-to-path batch jobs: read lines, compute, write text output.

``source`` is a folder of line tables, or ``TextFiles`` for text files and
folders.

Each job returns what it would report when it finishes (line counters,
output location) as a plain dict.  Counters are computed by an aggregate of
their own after the write, not with ``DataFrame.observe``: observed metrics
are accumulators, and a shuffle stage that is re-run after a lost executor
would add its updates again.  Every writer refuses an output path that
overlaps an input and replaces the output folder with Spark's overwrite
mode.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.operators import edges as ed
from quarry.operators import weblog as wl
from quarry.plans import citations, corpus, weblog
from quarry.sources import sinks
from quarry.sources.files import TextFiles, unnumbered

CITATION_SHARDS = 5
LOG_SHARDS = 4


def word_count_job(spark: SparkSession, source: str | TextFiles, output: str) -> dict:
    """``word<TAB>n`` lines ascending by the word's bytes."""
    counts = corpus.word_count(spark, unnumbered(source))
    sinks.write_kv_lines(counts, "word", "n", output, order=["word"])
    return {"output": output}


def pair_count_job(spark: SparkSession, source: str | TextFiles, output: str) -> dict:
    """``first second<TAB>n`` lines ordered by first, then second."""
    counts = corpus.pair_count(spark, source)
    sinks.write_kv_lines(counts, F.concat_ws(" ", "first", "second"), "n", output,
                         order=["first", "second"])
    return {"output": output}


def inverted_index_job(spark: SparkSession, source: str | TextFiles, output: str) -> dict:
    """``word<TAB>d1, d2, ...`` lines ascending by word."""
    index = corpus.inverted_index(spark, unnumbered(source))
    sinks.write_kv_lines(index, "word", F.array_join("docs", ", "), output, order=["word"])
    return {"output": output}


def _counters(df) -> dict:
    row = df.first()
    return {k: row[k] for k in row.asDict()}


def citation_adjacency_job(spark: SparkSession, source: str | TextFiles, output: str,
                           shards: int = CITATION_SHARDS) -> dict:
    """``src<TAB>d1,d2,...`` lines in ``shards`` key-disjoint files sorted by src."""
    lines = citations.lines(spark, unnumbered(source))
    adjacency = ed.adjacency_list(ed.parse_edges(lines))
    sinks.write_sharded(adjacency, "src", F.array_join("dsts", ","), output, shards)
    return {"output": output, **_counters(ed.edge_line_counts(lines))}


def log_bytes_per_client_job(spark: SparkSession, source: str | TextFiles, output: str,
                             shards: int = LOG_SHARDS) -> dict:
    """``ip<TAB>total`` lines; shard ``k``'s clients in file ``k``, sorted by ip.

    Malformed lines are counted and skipped.  Totals are aggregated per full
    client first and only the (small) per-client rows are sharded, so a
    popular address prefix does not skew the aggregation.
    """
    totals = wl.with_prefix_shard(wl.bytes_per_client(wl.parse_access_log(weblog.lines(spark, unnumbered(source)))),
                                  shards)
    sinks.write_by_shard(totals, "ip", "total_bytes", "shard", output, shards)
    counts = _counters(wl.log_line_counts(weblog.raw_lines(spark, unnumbered(source))))
    return {"output": output, **counts}


def client_totals_sequence_file_job(spark: SparkSession, source: str | TextFiles, output: str) -> dict:
    """Per-client byte totals as a SequenceFile of text keys and decimal text values."""
    totals = weblog.client_totals(spark, source)
    sinks.write_sequence_file(totals, "ip", "total_bytes", output)
    return {"output": output}


def parsed_access_log_job(spark: SparkSession, source: str | TextFiles, output: str) -> dict:
    """The typed record table as Parquet; rows with an impossible date keep ``ts`` NULL."""
    recs = weblog.parsed_access_log(spark, source)
    sinks.guard_output(recs, output)
    recs.write.mode("overwrite").parquet(output)
    return {"output": output}


def log_rejected_lines_job(spark: SparkSession, source: str | TextFiles, quarantine: str) -> dict:
    """Write the lines failing the strict grammar as text lines to ``quarantine``."""
    rejected = weblog.log_rejected_lines(spark, source)
    sinks.write_lines(rejected, "line", quarantine)
    return {"quarantine": quarantine}


def citation_rejected_lines_job(spark: SparkSession, source: str | TextFiles, quarantine: str) -> dict:
    """Write the citation lines that are not a two-field edge to ``quarantine``."""
    rejected = citations.citation_rejected_lines(spark, source)
    sinks.write_lines(rejected, "line", quarantine)
    return {"quarantine": quarantine}


def lenient_access_log_job(spark: SparkSession, source: str | TextFiles, output: str, quarantine: str) -> dict:
    """Typed lenient parse as Parquet, and the lines that still fail as text."""
    lines = weblog.lines(spark, source)
    parsed = wl.lenient_parse(lines)
    sinks.guard_output(parsed, output)
    parsed.write.mode("overwrite").parquet(output)
    sinks.write_lines(wl.lenient_rejected(lines), "line", quarantine)
    return {"output": output, "quarantine": quarantine}


def numeric_citation_edges_job(spark: SparkSession, source: str | TextFiles, output: str, dropped: str) -> dict:
    """Typed edge counts as Parquet; the dropped lines as text, with their number."""
    kept, rejected = ed.numeric_edges(citations.lines(spark, unnumbered(source)))
    counts = ed.numeric_edge_counts(kept)
    sinks.guard_output(counts, output)
    counts.write.mode("overwrite").parquet(output)
    sinks.write_lines(rejected, "line", dropped)
    return {"output": output, "dropped_path": dropped, "dropped": rejected.count()}
