"""Citation edge operators: validation, adjacency lists, degrees.

Input frames are distinct ``source_file, line_no, line`` rows.  An edge is a
line with exactly two non-empty comma fields; vertex text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.edges import edge_fields, field_count, is_edge

KEY = ["source_file", "line_no"]


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", edge_fields("line"))


def parse_edges(lines: DataFrame, keep=KEY) -> DataFrame:
    """``<keep>, src, dst`` for every valid edge line."""
    f = with_fields(lines)
    return (f.where(is_edge("_fields"))
            .select(*keep, F.col("_fields")[0].alias("src"), F.col("_fields")[1].alias("dst")))


def edge_line_counts(lines: DataFrame) -> DataFrame:
    """One row: total, valid and bad lines."""
    ok = is_edge(edge_fields("line"))
    return (lines.agg(F.count("*").alias("total"), F.count_if(ok).alias("valid"))
            .select("total", "valid", (F.col("total") - F.col("valid")).alias("bad")))


def edge_line_counts_per_file(lines: DataFrame) -> DataFrame:
    """Per source file: total, valid and bad lines."""
    ok = is_edge(edge_fields("line"))
    return (lines.groupBy("source_file").agg(F.count("*").alias("total"), F.count_if(ok).alias("valid"))
            .select("source_file", "total", "valid", (F.col("total") - F.col("valid")).alias("bad")))


def rejected_edge_lines(lines: DataFrame) -> DataFrame:
    """Bad lines with their non-empty field count."""
    f = with_fields(lines)
    return (f.where(~is_edge("_fields"))
            .select(*KEY, "line", field_count("_fields").alias("fields")))


def edge_runs(lines: DataFrame) -> DataFrame:
    """Edges from lines holding several in a row: fields (1,2), (3,4), ...

    Lines with an odd or zero field count give no edges.
    """
    f = with_fields(lines)
    n = F.size("_fields")
    return (f.where((n > 0) & (n % 2 == 0))
            .select(*KEY, F.posexplode(F.transform(
                F.sequence(F.lit(0), (n / 2).cast("int") - 1),
                lambda i: F.struct(F.col("_fields")[i * 2].alias("src"),
                                   F.col("_fields")[i * 2 + 1].alias("dst")))).alias("_p", "_e"))
            .select(*KEY, (F.col("_p") + 1).cast("int").alias("pos"),
                    F.col("_e.src").alias("src"), F.col("_e.dst").alias("dst")))


def adjacency_list(edges: DataFrame, key: str = "src", value: str = "dst",
                   out: str = "dsts") -> DataFrame:
    """One row per ``key`` with every ``value`` (duplicates kept), ascending by bytes."""
    return edges.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(out))


def drop_stop_sources(edges: DataFrame, stop: DataFrame) -> DataFrame:
    """Edges whose ``src`` equals no stop word (exact, case-sensitive)."""
    keys = stop.select(F.col("word").alias("_stop")).distinct()
    return edges.join(keys, edges["src"] == keys["_stop"], "left_anti")


def degrees(edges: DataFrame) -> DataFrame:
    """``vertex, out_degree, in_degree`` counting every edge occurrence.

    Both directions come from one pass: each edge yields a row for its
    source and one for its target, summed per vertex.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("vertex"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("vertex"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e"))
    return (ends.groupBy(F.col("e.vertex").alias("vertex"))
            .agg(F.sum("e.o").cast("bigint").alias("out_degree"),
                 F.sum("e.i").cast("bigint").alias("in_degree")))


def degree_distribution(deg: DataFrame) -> DataFrame:
    """``direction, degree, vertices`` for degrees of at least 1."""
    both = deg.select(F.explode(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")))).alias("d"))
    return (both.where(F.col("d.degree") >= 1)
            .groupBy(F.col("d.direction").alias("direction"), F.col("d.degree").alias("degree"))
            .agg(F.count("*").alias("vertices")))


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """``src, dst, n, self``: distinct citations with how often each was listed."""
    return (edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
            .withColumn("self", F.col("src") == F.col("dst")))


def distinct_citations(edges: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` without self-citations."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def citation_counts(edges: DataFrame) -> DataFrame:
    """``patent, citations``: distinct citing patents per cited patent."""
    return (distinct_citations(edges).groupBy(F.col("dst").alias("patent"))
            .agg(F.count("*").alias("citations")))


NUMERIC_EDGE = r"\A([0-9]+),([0-9]+)\z"
_TRIM = " \t\r"


def numeric_edges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, dropped)``: typed ``citing, cited`` edges and the other lines.

    A kept line is two runs of ASCII digits joined by one comma once spaces,
    tabs and carriage returns are trimmed from the line and from each field,
    and both fit 64 bits.  Every other line is dropped.
    """
    trimmed = F.btrim("line", F.lit(_TRIM))
    parts = F.split(trimmed, ",", -1)
    canon = F.when(F.size(parts) == 2,
                   F.concat_ws(",", F.btrim(parts[0], F.lit(_TRIM)), F.btrim(parts[1], F.lit(_TRIM))))
    typed = lines.withColumn("_canon", canon).select(
        *KEY, "line", *(F.regexp_extract("_canon", NUMERIC_EDGE, k).try_cast("bigint").alias(c)
                        for k, c in ((1, "citing"), (2, "cited"))))
    whole = F.col("citing").isNotNull() & F.col("cited").isNotNull()
    kept = typed.where(whole).select(*KEY, "citing", "cited")
    dropped = typed.where(~whole).select(*KEY, "line")
    return kept, dropped


def numeric_edge_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy("citing", "cited").agg(F.count("*").alias("n"))
