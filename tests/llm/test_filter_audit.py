import collections
import itertools
import re

from quarry.llm import filter_audit as module


def failures(docs):
    """Letters of the filters that each (id, text, part) fails, plainly counted."""
    out = []
    for i, text, part in docs:
        t, i = text or "", module.NO_ID if i is None else i
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        copy = any((module.NO_ID if j is None else j) < i and (u or "") == t for j, u, _ in docs)
        out.append("".join(f for f, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            re.search("[#$%&*|]", t), copy)) if fails))
    return out


def plain_audit(docs, labels):
    rows, failed = collections.defaultdict(lambda: [0] * 7), failures(docs)
    for (i, _, part), fails in zip(docs, failed):
        for order in itertools.permutations("ABCDE"):
            first = next((f for f in order if f in fails), None)
            for step, f in enumerate(order, 1):
                row = rows[part or "", "".join(order), step]
                removed = f == first
                row[0] += first is None or order.index(first) >= step
                row[1] += removed
                row[2] += f in fails and not removed
                row[3] += fails == f
                row[4] += removed and labels.get(i, (0, 0))[0] == 1
                row[5] += removed and labels.get(i, (0, 0))[1] == 1
    for part in {key[0] for key in rows}:
        for f in "ABCDE":
            mine = [row for (p, order, step), row in rows.items() if p == part and order[step - 1] == f]
            total = sum(row[1] for row in mine)
            for row in mine:
                row[6] = total
    return {key: tuple(row) for key, row in rows.items()}


def test_audit_matches_plain_counts_as_smaller_ids_arrive(spark, scratch_folder, prose):
    long = [prose(k, 260) for k in range(4)]
    texts = [None, "", " \n", "SHOUT", "a $", long[0], long[1], long[1] + " #", "no " * 300, long[2].upper(), long[3], "é" * 49 + "A"]
    batches = [[(100 - 10 * k + j, t, ["web", "", None, "books"][j % 4]) for j, t in enumerate(texts[k % 3:])] for k in range(4)]
    batches[2] += [(95, long[0], "books"), (95, long[0], "web"), (95, long[0], "web"), (None, long[0], "web"), (None, "alone", "web")]
    batches.append([(500 + j, long[0], "web") for j in range(50)])
    marks = [(95, 1, 1), (100, 1, 0), (81, 0, 1), (71, 1, 0), (71, None, 1), (85, 1, 0), (500, 1, 1), (9999, 1, 1), (510, None, None)]
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    schema = "doc_id bigint, text string, source string"
    work, counters = f"{scratch_folder}/work", None
    for k in range(0, len(batches), 2):  # the second and third call go on where the one before stopped
        for rows in batches[k:k + 2]:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_folder}/docs")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_folder}/docs")
        counters = module.count_failures(stream, labels, work, buckets=3)
    best = {i: (max(q or 0 for j, q, _ in marks if j == i), max(t or 0 for j, _, t in marks if j == i)) for i, _, _ in marks}
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in module.orders_of_filters(counters).collect()}
    assert got == plain_audit([d for b in batches for d in b], best)


def test_empty_table(spark, scratch_folder):
    schema = "doc_id bigint, text string, source string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch_folder}/docs")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert module.audit_filters(spark.readStream.schema(schema).parquet(f"{scratch_folder}/docs"), labels, 0).collect() == []
