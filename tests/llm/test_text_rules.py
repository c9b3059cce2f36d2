import hashlib
import os
import random
import re
from collections import Counter

from quarry.llm.benchmark_overlap import find_benchmark_items, without_benchmark_items
from quarry.llm.rule_votes import judge_texts
from quarry.llm.secrets import find_secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_statistics_match_a_plain_count_and_junk_is_judged_bad(documents, prose):
    good = [prose(k, 150) for k in range(40)]
    junk = [" ".join(w + "***" for w in prose(100 + k, 150).split()) for k in range(4)]
    texts = [None, "", "\n \n", "a a a a a a a", "x y z v w x y z v w q", "one\none\n\n two\none", *good, *junk, "a b c d e " * 3000]
    got = {r.id: r for r in judge_texts(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(grams)
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        covered = {k + j for k, g in enumerate(grams) if seen[g] > 1 for j in range(5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
    assert all(got[6 + k].good > 0.5 for k in range(40))
    assert all(got[46 + k].good < 0.5 for k in range(4))


def test_secrets(documents):
    # All keys and passwords here are made up for the test.
    texts = [None, "", 'é Token: "abcdef12" and PASSWORD=abc, api-key', "AKIA" + "Q7" * 8 + " AKIASHORT",
             "run " + "0f" * 16, "see sT9xQ2vLp0Zk3WmB7rYd in the log", "id 123e4567-e89b-12d3-a456-426614174000 internationalization"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        got = {r.id: r for r in find_secrets(documents(texts), f.read()).collect()}
    assert [got[i].spans for i in range(7)] == [
        "", "", "assign:2:18", "access:0:20", "hex:4:36", "random:4:24", ""]
    assert got[2].base_sha256 == hashlib.sha256(b"assign:2:18").hexdigest()
    assert got[5].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_random_keys_joined_to_words_are_found(documents):
    # All keys here are made up for the test.
    key = "sT9xQ2vLp0Zk3WmB7rYd"
    starts = ["com/account/reset/", "com/documents/shared/", "my-service-production-"]
    texts = [*(start + key for start in starts), f"com/documents/shared/{key}/download/latest",
             "com/documents/shared/123e4567-e89b-12d3-a456-426614174000/Download", "Internationalization/of-documents/2024/01/15/v2"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        got = {r.id: r.spans for r in find_secrets(documents(texts), f.read()).collect()}
    for k, text in enumerate(texts[:4]):
        (kind, start, end), = [span.split(":") for span in got[k].split(",")]
        assert kind == "random" and key in text[int(start):int(end)]
    assert got[4] == got[5] == ""


def test_benchmark_items_are_found_and_clean_texts_stay(spark, documents, prose):
    items = [prose(500 + k, n) for k, n in enumerate((15, 37, 59, 150))]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, " ")], "item_id int, text string")
    edited = items[2].split()
    edited[0], edited[-1] = "glued" + edited[0], edited[-1] + "."
    texts = [None, "", prose(1, 400), *(f"{prose(2, 90)} {t} {prose(3, 70)}" for t in items), items[1].upper(),
             f"{prose(4, 30)} {' '.join(edited)} {prose(5, 30)}", " ".join(items[1].split()[:18])]
    found = find_benchmark_items(documents(texts), benchmark).collect()
    assert {(r.id, r.item_id, r.first_word) for r in found} == {
        (3, 0, 90), (4, 1, 90), (5, 2, 90), (6, 3, 90), (7, 1, 0), (8, 2, 29)}  # the last lacks its first word
    kept = without_benchmark_items(documents(texts), benchmark)
    assert kept.columns == documents([]).columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 9]


def test_scattered_edits_do_not_hide_long_benchmark_items(spark, documents, prose):
    items = [prose(600 + k, n) for k, n in enumerate([200] * 40 + [1000] * 40)]
    texts, draw = [], random.Random(3)
    for item in items:
        words = item.split()
        for k in draw.sample(range(len(words)), len(words) * 35 // 1000):
            words[k] = "edited"
        texts.append(f"{prose(6, 40)} {' '.join(words)} {prose(7, 40)}")
    # One word in 30 leaves 0.83 of the shingles, and no long stretch.
    texts.append(" ".join("edited" if k % 30 == 29 else w for k, w in enumerate(items[40].split())))
    held = []
    for text, item in zip(texts, [*items, items[40]]):
        grams = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (text.split(), item.split())]
        held.append(len(grams[0] & grams[1]) >= 0.81 * len(grams[1]))
    assert sum(held) > 60 and held[-1]
    found = find_benchmark_items(documents(texts), spark.createDataFrame([*enumerate(items)], "item_id int, text string")).collect()
    expected = {(k, k if k < 80 else 40) for k, enough in enumerate(held) if enough}
    assert expected <= {(r.id, r.item_id) for r in found}


def test_benchmark_items_of_a_few_words_are_found(spark, documents):
    benchmark = spark.createDataFrame([(1, "Zebra"), (2, "two words"), (3, "just three words"), (4, "all of four words")], "item_id int, text string")
    texts = ["a zebra ran", "here are two words", "just three words", "not all of four words here", "two other words", "all of the four words"]
    found = find_benchmark_items(documents(texts), benchmark).collect()
    assert {(r.id, r.item_id, r.first_word) for r in found} == {(0, 1, 1), (1, 2, 2), (2, 3, 0), (3, 4, 1)}
