"""Queries over citation edge lists (``citation_lines``).

A line is a distinct ``(source_file, line_no)``.  It is an edge when
splitting on ``,`` and dropping empty fields leaves exactly two fields
(``src``, ``dst``), kept exactly: no trimming, quotes are data, so the header
line ``"CITING","CITED"`` is an edge too.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cores as co
from quarry.operators import cycles as cy
from quarry.operators import edges as ed
from quarry.operators import graph as gr
from quarry.operators import influence as nf
from quarry.operators import text as tx
from quarry.sources import tables

_SQL_EDGES = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line FROM citation_lines),
f AS (SELECT source_file, line_no, line, list_filter(string_split(line, ','), lambda x: x <> '') AS fields FROM lines),
edges AS (SELECT source_file, line_no, fields[1] AS src, fields[2] AS dst FROM f WHERE len(fields) = 2)
"""


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.citation_lines(spark, tables_dir)


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ed.parse_edges(lines(spark, tables_dir))


def citation_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citing patent to all cited patents, duplicates kept: ``src, dsts``."""
    return ed.adjacency_list(edges(spark, tables_dir))


CITATION_ADJACENCY_SQL = _SQL_EDGES + "SELECT src, list_sort(list(dst)) AS dsts FROM edges GROUP BY src"


def citation_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid and bad lines."""
    return ed.edge_line_counts(lines(spark, tables_dir))


CITATION_LINE_COUNTS_SQL = _SQL_EDGES + """
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE len(fields) = 2)::BIGINT AS valid,
  count(*) FILTER (WHERE len(fields) <> 2)::BIGINT AS bad FROM f"""


def citation_line_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid and bad lines per source file, to locate dirty edge files."""
    return ed.edge_line_counts_per_file(lines(spark, tables_dir))


CITATION_LINE_COUNTS_PER_FILE_SQL = _SQL_EDGES + """
SELECT source_file, count(*)::BIGINT AS total, count(*) FILTER (WHERE len(fields) = 2)::BIGINT AS valid,
  count(*) FILTER (WHERE len(fields) <> 2)::BIGINT AS bad FROM f GROUP BY source_file"""


def citation_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not a two-field edge, with their field count."""
    return ed.rejected_edge_lines(lines(spark, tables_dir))


CITATION_REJECTED_LINES_SQL = _SQL_EDGES + """
SELECT source_file, line_no, line, len(fields)::INT AS fields FROM f WHERE len(fields) <> 2"""


def citation_edge_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges from lines with several in a row, fields paired in turn."""
    return ed.edge_runs(lines(spark, tables_dir))


CITATION_EDGE_RUNS_SQL = _SQL_EDGES + """,
r AS (SELECT source_file, line_no, fields, unnest(generate_series(1, len(fields) // 2)) AS pos FROM f
      WHERE len(fields) > 0 AND len(fields) % 2 = 0)
SELECT source_file, line_no, pos::INT AS pos, fields[2 * pos - 1] AS src, fields[2 * pos] AS dst FROM r"""


def citation_adjacency_without_stop_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lists after dropping edges whose src is a stop word."""
    kept = ed.drop_stop_sources(edges(spark, tables_dir), tables.stop_words(spark, tables_dir))
    return ed.adjacency_list(kept)


CITATION_ADJACENCY_WITHOUT_STOP_SOURCES_SQL = _SQL_EDGES + """
SELECT src, list_sort(list(dst)) AS dsts FROM edges
WHERE src NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY src"""


def cited_by_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited patent to all patents citing it: ``dst, citing``."""
    return ed.adjacency_list(edges(spark, tables_dir), key="dst", value="src", out="citing")


CITED_BY_LISTS_SQL = _SQL_EDGES + "SELECT dst, list_sort(list(src)) AS citing FROM edges GROUP BY dst"


def citation_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out- and in-degree of every vertex."""
    return ed.degrees(edges(spark, tables_dir))


CITATION_DEGREES_SQL = _SQL_EDGES + """,
o AS (SELECT src AS vertex, count(*) AS n FROM edges GROUP BY 1),
i AS (SELECT dst AS vertex, count(*) AS n FROM edges GROUP BY 1)
SELECT coalesce(o.vertex, i.vertex) AS vertex, coalesce(o.n, 0)::BIGINT AS out_degree,
  coalesce(i.n, 0)::BIGINT AS in_degree FROM o FULL OUTER JOIN i ON o.vertex = i.vertex"""


def citation_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vertices have each out-degree and in-degree."""
    return ed.degree_distribution(ed.degrees(edges(spark, tables_dir)))


CITATION_DEGREE_DISTRIBUTION_SQL = _SQL_EDGES + """,
o AS (SELECT src AS vertex, count(*) AS d FROM edges GROUP BY 1),
i AS (SELECT dst AS vertex, count(*) AS d FROM edges GROUP BY 1)
SELECT 'out' AS direction, d::BIGINT AS degree, count(*)::BIGINT AS vertices FROM o GROUP BY d
UNION ALL SELECT 'in', d::BIGINT, count(*)::BIGINT FROM i GROUP BY d"""


def citation_edge_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct citations with how often each was listed."""
    return ed.edge_multiplicity(edges(spark, tables_dir))


CITATION_EDGE_MULTIPLICITY_SQL = _SQL_EDGES + """
SELECT src, dst, count(*)::BIGINT AS n, src = dst AS self FROM edges GROUP BY src, dst"""


def top_cited_patents(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` patents cited by the most distinct other patents."""
    counts = ed.citation_counts(edges(spark, tables_dir))
    return tx.top_by_count(counts, k, "citations", ["patent"]).select("rank", "patent", "citations")


TOP_CITED_PATENTS_SQL = _SQL_EDGES + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY citations DESC, patent)::INT AS rank, patent, citations
  FROM (SELECT dst AS patent, count(DISTINCT src)::BIGINT AS citations FROM edges WHERE src <> dst GROUP BY dst))
WHERE rank <= 100"""


def numeric_citation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``citing, cited`` edges from cleanly numeric lines, with counts."""
    kept, _ = ed.numeric_edges(lines(spark, tables_dir))
    return ed.numeric_edge_counts(kept)


NUMERIC_CITATION_EDGES_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line FROM citation_lines),
p AS (SELECT string_split(trim(line, ' \t\r'), ',') AS parts FROM lines),
c AS (SELECT trim(parts[1], ' \t\r') AS a, trim(parts[2], ' \t\r') AS b FROM p WHERE len(parts) = 2)
SELECT a::BIGINT AS citing, b::BIGINT AS cited, count(*)::BIGINT AS n FROM c
WHERE regexp_full_match(a, '[0-9]+') AND regexp_full_match(b, '[0-9]+') GROUP BY 1, 2"""


# --- graph algorithms --------------------------------------------------------

def citation_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every patent over distinct citations without self-citations."""
    return gr.pagerank(edges(spark, tables_dir))


def citation_hits_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub and authority scores of every patent."""
    return gr.hits(edges(spark, tables_dir))


def citation_weak_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected component (smallest member) and its size, per patent."""
    return gr.weak_components(edges(spark, tables_dir))


def citation_cycle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents that cite each other in circles, which points to wrong edges: a patent can only cite earlier ones."""
    return cy.cycle_groups(edges(spark, tables_dir))


# Reachability by recursion; fit for small tables only.
CITATION_CYCLE_GROUPS_SQL = _SQL_EDGES.replace("WITH lines", "WITH RECURSIVE lines", 1) + """,
pairs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
core AS (SELECT * FROM pairs WHERE src IN (SELECT dst FROM pairs) AND dst IN (SELECT src FROM pairs)),
reach AS (SELECT src, dst FROM core UNION SELECT r.src, c.dst FROM reach r JOIN core c ON r.dst = c.src),
mutual AS (SELECT a.src AS vertex, a.dst AS other FROM reach a JOIN reach b ON a.src = b.dst AND a.dst = b.src),
groups AS (SELECT vertex, min(other) AS cycle_group, count(*) AS size FROM mutual GROUP BY vertex HAVING count(*) > 1),
inside AS (SELECT g.cycle_group, count(*) AS inner_edges FROM pairs p JOIN groups g ON g.vertex = p.src
           JOIN groups h ON h.vertex = p.dst AND h.cycle_group = g.cycle_group GROUP BY 1)
SELECT vertex, cycle_group, size, inner_edges FROM groups JOIN inside USING (cycle_group)"""


def citation_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each patent lies in the densely linked part of the citation graph."""
    return co.core_numbers(edges(spark, tables_dir))


def citation_influence_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many patents build on each patent, directly or through chains of citations."""
    return nf.influence(edges(spark, tables_dir))


def citation_two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patents reached in one step and within two steps."""
    return gr.two_hop_reach(edges(spark, tables_dir))


CITATION_TWO_HOP_REACH_SQL = _SQL_EDGES + """,
p AS (SELECT DISTINCT src, dst FROM edges),
r AS (SELECT src, dst FROM p UNION SELECT p1.src, p2.dst FROM p p1 JOIN p p2 ON p1.dst = p2.src)
SELECT s.src AS vertex,
  (SELECT count(*) FROM p WHERE p.src = s.src AND p.dst <> s.src)::BIGINT AS direct,
  (SELECT count(*) FROM r WHERE r.src = s.src AND r.dst <> s.src)::BIGINT AS within_two
FROM (SELECT DISTINCT src FROM p) s"""


def citation_descendant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents reachable through citation chains of any length, and the depth."""
    return gr.descendant_counts(edges(spark, tables_dir))


def co_citation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of patents cited together by at least two citing patents."""
    return gr.co_citation_pairs(edges(spark, tables_dir))


CO_CITATION_PAIRS_SQL = _SQL_EDGES + """,
s AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)
SELECT x.dst AS a, y.dst AS b, count(*)::BIGINT AS n FROM s x JOIN s y ON x.src = y.src AND x.dst < y.dst
GROUP BY 1, 2 HAVING count(*) >= 2"""


def approx_distinct_patents(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct vertices (src or dst) and distinct sources, in one pass.

    One HyperLogLog sketch per column; the vertex estimate is the union of
    the two sketches, so the edge list is read once and never exploded.
    """
    raw = tables.read_table(spark, tables_dir, "citation_lines").select("source_file", "line_no", "line")
    sketches = ed.parse_edges(raw).agg(
        F.hll_sketch_agg("src", lg_k).alias("_s"), F.hll_sketch_agg("dst", lg_k).alias("_d"))
    return sketches.select(
        F.hll_sketch_estimate(F.hll_union("_s", "_d")).cast("double").alias("vertices"),
        F.hll_sketch_estimate("_s").cast("double").alias("sources"))
