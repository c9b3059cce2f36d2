"""Long chains, dropped lines, output guards, and shuffles that carry no raw text."""

import os

import pytest
from tables import write_table

from quarry.operators.edges import numeric_edges
from quarry.operators.graph import weak_components
from quarry.plans import corpus, weblog
from quarry.sources.sinks import write_lines


def test_a_long_chain_is_one_component(spark):
    # The smallest label is at one end and the next smallest at the other.
    edges = [(f"v{k:04d}", f"v{k + 1:04d}") for k in range(2, 450)] + [("v0450", "v0000"), ("v0002", "v0001")]
    got = weak_components(spark.createDataFrame([*edges, ("x", "x")], "src string, dst string")).collect()
    assert {(r.component, r.size) for r in got} == {("v0000", 451), ("x", 1)} and len(got) == 452


def test_every_line_is_a_numeric_edge_or_dropped(spark):
    lines = ["1,2", " 3 , 4\r", "9223372036854775808,1", "a,1", None, "1,2,3"]
    rows = spark.createDataFrame([("f", k, x) for k, x in enumerate(lines)], "source_file string, line_no bigint, line string")
    kept, dropped = numeric_edges(rows)
    assert sorted((r.citing, r.cited) for r in kept.collect()) == [(1, 2), (3, 4)]
    assert sorted(r.line_no for r in dropped.collect()) == [2, 3, 4, 5]


@pytest.mark.parametrize("name", ["in put", "in%20put", "in+put"])
def test_outputs_over_inputs_are_refused(spark, scratch, name):
    source = os.path.join(scratch, name)
    spark.createDataFrame([("a",)], "line string").write.parquet(source)
    rows = spark.read.parquet(source)
    for output in (source, scratch, os.path.join(source, "below"), "file://" + source, "relative/out"):
        with pytest.raises(ValueError):
            write_lines(rows, "line", output)
    write_lines(rows, "line", source + "-out")
    assert rows.count() == 1


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsed_logs_are_shuffled_without_their_text(spark, sf001):
    plan = _plan(weblog.status_code_counts(spark, sf001))
    final = plan[:plan.find("== Initial Plan ==")]
    carried = [line for line in final.splitlines() if "HashAggregate(keys=[log_file" in line]
    assert carried and not any("line#" in line or "request#" in line for line in carried)


def test_pair_count_reads_its_table_once(spark, sf001):
    plan = _plan(corpus.pair_count(spark, sf001))
    final = plan[:plan.find("== Initial Plan ==")]
    assert final.count("FileScan parquet") - final.count("ReusedExchange") <= 1


def test_samples_do_not_depend_on_storage(spark, scratch):
    line = '10.0.0.{} - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5'
    rows = [("f", k, line.format(k % 250)) for k in range(3000)]
    for folder, order in (("a", rows), ("b", rows[::-1] + rows[:500])):
        write_table(spark, os.path.join(scratch, folder), "access_log_lines", order)
    first, second = (sorted(r.line_no for r in weblog.sampled_log_lines(spark, os.path.join(scratch, f)).collect()) for f in "ab")
    assert first == second and 5 <= len(first) <= 90
