import os

import pytest
from pyspark.errors import AnalysisException

from quarry.plans import corpus, jobs
from quarry.sources.files import TextFiles, read_ordered_lines
from tables import lines_of, read_text_parts, write_table

CONTENT = "﻿one two\r\nthree\rfour, five\n\n\x0bsix\n" + "".join(f"line {k} of many\n" for k in range(500)) + "no end"
LINES = ["one two", "three", "four, five", "", "\x0bsix", *[f"line {k} of many" for k in range(500)], "no end"]
NAMES = ["a b+c%20(1).txt", "naïve.TXT", "deep/er/doc1.txt"]


@pytest.fixture()
def folder(scratch):
    for name in NAMES:
        path = os.path.join(scratch, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(CONTENT)
    return os.path.join(scratch, "in")


@pytest.mark.parametrize("split", ["128m", "1000", "97"])
def test_lines_are_the_same_however_files_are_split(spark, folder, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = read_ordered_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.file_path.removeprefix("file:").removeprefix("//"), r.line_no, r.line) for r in got) == sorted(
        (os.path.join(folder, name), k, line) for name in NAMES for k, line in enumerate(LINES, 1))


def test_jobs_write_the_same_from_text_and_from_tables(spark, folder, scratch):
    write_table(spark, scratch, "corpus_lines", [r for name in NAMES for r in lines_of(f"/{name}", "corpus_lines", LINES)])
    several = TextFiles([os.path.join(folder, "deep"), *(os.path.join(folder, name) for name in NAMES[:2])])
    for job in (jobs.word_count_job, jobs.pair_count_job, jobs.inverted_index_job):
        for source, out in ((scratch, "a"), (TextFiles(folder), "b"), (several, "c")):
            job(spark, source, os.path.join(scratch, out))
        want = read_text_parts(os.path.join(scratch, "a"))
        assert want and want == read_text_parts(os.path.join(scratch, "b")) == read_text_parts(os.path.join(scratch, "c"))


def test_line_counts_are_reported(spark, scratch):
    path = os.path.join(scratch, "in", "edges.txt")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as f:
        f.write("1,2\n1,3\nbad\n")
    report = jobs.citation_adjacency_job(spark, TextFiles(path), os.path.join(scratch, "out"))
    assert (report["total"], report["valid"], report["bad"]) == (3, 2, 1)


def test_missing_and_overlapping_paths_are_refused(spark, folder, scratch):
    with pytest.raises(AnalysisException):
        corpus.word_count(spark, TextFiles([folder, os.path.join(scratch, "missing")])).collect()
    for output in (folder, scratch, os.path.join(folder, NAMES[0])):
        with pytest.raises(ValueError):
            jobs.word_count_job(spark, TextFiles(folder), output)


def test_many_folders_are_listed_by_few_tasks_and_once(spark, scratch):
    for k in range(60):
        os.makedirs(os.path.join(scratch, "in", f"d{k}"))
        with open(os.path.join(scratch, "in", f"d{k}", "a.txt"), "w") as f:
            f.write("a b\n")

    def tasks(group, run):
        spark.sparkContext.setJobGroup(group, group)
        found, status = run(), spark.sparkContext.statusTracker()
        stages = [s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
        return found, sum(status.getStageInfo(s).numTasks for s in stages)

    source, listing = tasks("listing", lambda: TextFiles(os.path.join(scratch, "in")).listed(spark))
    plain, again = tasks("again", lambda: [source.lines(spark, "file_path") for _ in range(3)])
    _, unlisted = tasks("unlisted", lambda: TextFiles(os.path.join(scratch, "in")).lines(spark, "file_path"))
    assert 0 < listing == unlisted <= spark.sparkContext.defaultParallelism and again == 0
    assert [lines.count() for lines in plain] == [60] * 3
