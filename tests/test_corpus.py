"""Word counts, cleaned words, pairs and the inverted index on small built tables."""

import os

from tables import lines_of, read_text_parts, write_table

from quarry.functions.text import clean_words, tokens
from quarry.plans import corpus, jobs

RIVER_TEXT = [
    "The river runs, the river",
    "bends. North of a mill",
    "the river runs.",
]
RIVER_PAIRS = [
    "The river\t1", "North of\t1", "a mill\t1", "bends North\t1", "mill the\t1", "of a\t1",
    "river bends\t1", "river runs\t2", "runs the\t1", "the river\t2",
]


def _corpus(spark, scratch, files: dict, repeat_first=False):
    rows = []
    for path, text in files.items():
        rows += lines_of(path, "corpus_lines", text)
    if repeat_first:
        rows.append(rows[0])
    write_table(spark, scratch, "corpus_lines", rows)
    write_table(spark, scratch, "stop_words", [("car",), ("jeep",), ("suv",), ("car",), ("  the",)])
    return scratch


def test_word_count_delimiters_and_stop_words(spark, scratch):
    d = _corpus(spark, scratch, {"/c/a.txt": ["car jeep car", "Car\tsuv  car,", "", "  bus bus "]},
                repeat_first=True)
    got = {r.word: r.n for r in corpus.word_count(spark, d).collect()}
    assert got == {"Car": 1, "bus": 2, "car": 2, "car,": 1, "jeep": 1, "suv": 1}
    kept = {r.word: r.n for r in corpus.word_count_without_stop_words(spark, d).collect()}
    assert kept == {"Car": 1, "bus": 2, "car,": 1}


def test_token_delimiters_are_exactly_five(spark):
    df = spark.createDataFrame([("a\x0bb c d\fe\rf\ng\th",)], "line string")
    assert df.select(tokens("line")).first()[0] == ["a\x0bb", "c d", "e", "f", "g", "h"]


def test_clean_words_empty_word_rule(spark):
    df = spark.createDataFrame([(x,) for x in ["a,b 3.14", "", "!!!", " don't", "café ab 314"]], "line string")
    rows = [r[0] for r in df.select(clean_words("line")).collect()]
    assert rows == [["ab", "314"], [""], [], ["", "don", "t"], ["caf", "ab", "314"]]
    plain = [r[0] for r in df.select(clean_words("line", keep_empty=False)).collect()]
    assert plain == [["ab", "314"], [], [], ["don", "t"], ["caf", "ab", "314"]]


def test_pairs_cross_lines_not_files(spark, scratch):
    d = _corpus(spark, scratch, {"/c/one.txt": ["a,b 3.14", "", "!!!", " don't", "café ab 314"],
                                 "/c/two.txt": ["x y"]})
    got = sorted(tuple(r) for r in corpus.pair_count(spark, d).collect())
    assert got == [("", "", 1), ("", "don", 1), ("314", "", 1), ("ab", "314", 2), ("caf", "ab", 1),
                   ("don", "t", 1), ("t", "caf", 1), ("x", "y", 1)]
    nonempty = sorted(tuple(r) for r in corpus.pair_count_nonempty(spark, d).collect())
    assert nonempty == [("314", "don", 1), ("ab", "314", 2), ("caf", "ab", 1), ("don", "t", 1),
                        ("t", "caf", 1), ("x", "y", 1)]


def test_pair_count_job_output_crosses_lines(spark, scratch):
    d = _corpus(spark, scratch, {"/in/input.txt": RIVER_TEXT})
    out = os.path.join(scratch, "pairs-out")
    jobs.pair_count_job(spark, d, out)
    assert sorted(read_text_parts(out)) == sorted(RIVER_PAIRS)


def test_word_count_job_sorted_and_guarded(spark, scratch):
    d = _corpus(spark, scratch, {"/c/a.txt": ["b a Z 10 9", "a"]})
    out = os.path.join(scratch, "wc-out")
    jobs.word_count_job(spark, d, out)
    assert read_text_parts(out) == ["10\t1", "9\t1", "Z\t1", "a\t2", "b\t1"]
    jobs.word_count_job(spark, d, out)
    assert read_text_parts(out) == ["10\t1", "9\t1", "Z\t1", "a\t2", "b\t1"]
    for bad in (d, os.path.join(d, "corpus_lines.parquet"), os.path.join(d, "corpus_lines.parquet", "x")):
        try:
            jobs.word_count_job(spark, d, bad)
        except ValueError:
            continue
        raise AssertionError(f"writing to {bad} should be refused")
    assert os.path.exists(os.path.join(d, "corpus_lines.parquet"))


def test_inverted_index_exact_sets(spark, scratch):
    d = _corpus(spark, scratch, {"/x/doc10": ["red blue red"], "/x/doc1": ["red green"],
                                 "/y/a b.txt": ["blue"], "/z/doc1": ["green"]})
    got = {r.word: r.docs for r in corpus.inverted_index(spark, d).collect()}
    assert got == {"blue": ["a b.txt", "doc10"], "green": ["doc1"], "red": ["doc1", "doc10"]}
    out = os.path.join(scratch, "index-out")
    jobs.inverted_index_job(spark, d, out)
    assert read_text_parts(out) == ["blue\ta b.txt, doc10", "green\tdoc1", "red\tdoc1, doc10"]
    by_path = {r.word: r.paths for r in corpus.inverted_index_by_path(spark, d).collect()}
    assert by_path["green"] == ["/x/doc1", "/z/doc1"]
    collisions = corpus.document_name_collisions(spark, d).collect()
    assert [(r.base_name, r.n_paths, r.paths) for r in collisions] == [("doc1", 2, ["/x/doc1", "/z/doc1"])]


def test_search_tfidf_and_top(spark, scratch):
    d = _corpus(spark, scratch, {"/a/d1": ["car jeep", "car"], "/a/d2": ["car", "Car jeep,"],
                                 "/a/d3": ["jeep x"]})
    assert [r.doc for r in corpus.all_words_search(spark, d).collect()] == ["d1"]
    assert corpus.all_words_search(spark, d, words=[]).count() == 0
    assert sorted(r.doc for r in corpus.all_words_search(spark, d, words=["jeep", "jeep"]).collect()) == ["d1", "d3"]
    top = corpus.top_words(spark, d).collect()
    assert [(r.rank, r.word, r.n) for r in top[:2]] == [(1, "car", 3), (2, "jeep", 2)]
    tfidf = {(r.doc, r.word): r.score for r in corpus.tfidf_top_terms(spark, d).collect()}
    assert abs(tfidf[("d3", "x")] - 1.0986122886681098) < 1e-12


def test_line_stats_and_lengths(spark, scratch):
    d = _corpus(spark, scratch, {"/a/f": ["héllo  wörld", "", " \t", "x"]})
    r = corpus.file_line_stats(spark, d).first()
    assert (r.lines, r.blank_lines, r.tokens, r.chars, r.max_line_chars) == (4, 2, 3, 15, 12)
    hist = {x.length: x.n for x in corpus.token_length_histogram(spark, d).collect()}
    assert hist == {5: 2, 1: 1}


def test_case_folded_counts(spark, scratch):
    d = _corpus(spark, scratch, {"/a/f": ["Car CAR car", "İx ΟΔΟΣ"]})
    folded = {x.word: x.n for x in corpus.case_folded_word_count(spark, d).collect()}
    assert folded == {"car": 3, "i\u0307x": 1, "οδος": 1}


def test_command_line_runner(spark, scratch, capsys):
    from quarry.plans import run
    d = _corpus(spark, scratch, {"/c/a.txt": ["b a", "a"]})
    out = os.path.join(scratch, "cli-out")
    run.main(["word-count", d, out])
    assert read_text_parts(out) == ["a\t2", "b\t1"]
    assert '"output"' in capsys.readouterr().out
