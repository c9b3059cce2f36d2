"""Block-wise order scans, global positions and the text-file sources."""

import os
import random

from quarry.operators.ordered import global_positions, prefix_max_in_group, previous_nonnull_in_group
from quarry.sources import files


def _rows(n_groups=3, n=200, seed=5):
    rng = random.Random(seed)
    rows = []
    for g in range(n_groups):
        orders = rng.sample(range(10 * n), n)
        rows += [(f"g{g}", o, rng.randint(0, 1000)) for o in orders]
    return rows


def test_previous_nonnull_matches_brute_force(spark):
    rows = [(g, o, None if v % 4 == 0 else v) for g, o, v in _rows()]
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    for block in (1, 3, 64, 1 << 16):
        got = {(r.g, r.o): r.p for r in previous_nonnull_in_group(df, ["g"], "o", "v", "p", block=block).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            last = None
            for o, v in sorted((o, v) for gg, o, v in rows if gg == g):
                want[(g, o)] = last
                if v is not None:
                    last = v
        assert got == want, block


def test_prefix_max_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    for block in (1, 7, 1 << 16):
        got = {(r.g, r.o): r.m for r in prefix_max_in_group(df, ["g"], "o", "v", "m", block=block).collect()}
        for g, o, _ in rows:
            earlier = [v for gg, oo, v in rows if gg == g and oo < o]
            assert got[(g, o)] == (max(earlier) if earlier else None)


def test_global_positions_follow_the_order(spark):
    rows = [("a" if i % 3 else "b", i % 7, i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t bigint, i bigint")
    got = global_positions(df, ["k", "t", "i"], partitions=5).collect()
    by_seq = [(r.k, r.t, r.i) for r in sorted(got, key=lambda r: r.seq)]
    assert by_seq == sorted(rows)
    assert sorted(r.seq for r in got) == list(range(1, 301))


def test_read_ordered_lines_numbers_lines_across_splits(spark, scratch):
    paths = []
    for name, n in (("big.txt", 3000), ("small.txt", 5)):
        p = os.path.join(scratch, name)
        with open(p, "w", encoding="utf-8") as f:
            f.write("".join(f"{name} line {i}\n" for i in range(1, n + 1)))
        paths.append(p)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.read_ordered_lines(spark, paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 3005
    for r in rows:
        assert r.line == f"{os.path.basename(r.file_path)} line {r.line_no}"


def test_read_documents_decodes_names(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    for name in ("a b+c%d.txt", "doc1"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("x y\n")
    docs = sorted({r.doc for r in files.read_documents(spark, folder).collect()})
    assert docs == ["a b+c%d.txt", "doc1"]
    assert files.read_lines(spark, [folder, folder]).count() == 4
