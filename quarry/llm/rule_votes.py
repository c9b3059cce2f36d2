"""Quality of texts from rules that vote, weighed by expectation maximisation.

Each rule looks at one statistic of a text and votes good, votes bad or
abstains.  No single vote decides.  Good and bad texts are taken as two hidden
classes, in each of which every rule votes with its own frequencies;
expectation maximisation estimates those frequencies from how the rules agree
over all texts, and Bayes' rule turns a text's votes into the probability that
it is good.

All work on texts is done by built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.staging import Stage

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# The end of a word that closes with a letter and at most one punctuation mark.
PLAIN_END = r"\p{L}[.,;:!?]?(?=[\x20\x09-\x0D]|$)"
WINDOW = 5
ROUNDS = 40
# Share of good texts before any vote, and the weight of the starting frequencies as a share of all texts.
PRIOR_GOOD = 0.9
PRIOR_WEIGHT = 0.05
GOOD, BAD = 1, -1
# Starting frequencies of a good and of a bad vote among good texts, and among bad ones.
START = {GOOD: {GOOD: 0.7, BAD: 0.01}, BAD: {GOOD: 0.4, BAD: 0.4}}


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of words, characters, repeats and lines.

    A word is a run of characters other than blanks.  ``n_repeat_words`` counts
    the words covered by ``WINDOW``-word sequences that occur more than once.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    others = [c for c in docs.columns if c != text_column]
    split = docs.select(*others, text.alias("_text"), F.array_remove(F.split(text, BLANKS), "").alias("_words"),
                        F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("_lines"))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<bigint>"))
    counted = split.select(
        *others, F.size("_words").cast("bigint").alias("n_words"), F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count("_text", F.lit(PLAIN_END)).cast("bigint").alias("n_plain_words"),
        F.size(F.array_distinct("_words")).cast("bigint").alias("n_distinct_words"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("_windows"))
    kept = [c for c in counted.columns if c != "_windows"]
    # Most texts repeat no window; only the others are sorted.
    placed = counted.select(*kept, F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_placed"))
    again = placed.select(*kept, F.sort_array(F.transform(F.filter("_placed", lambda w, i: (
        F.coalesce(F.get("_placed", i - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get("_placed", i + 1)["h"] == w["h"], F.lit(False)))),
        lambda w: w["i"])).alias("_again"))
    covered = F.aggregate(F.transform("_again", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_again", i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return again.select(*kept, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def _vote(good: Column, bad: Column) -> Column:
    """A vote from two conditions; a condition on nothing (null) abstains."""
    return F.when(bad, F.lit(BAD)).when(good, F.lit(GOOD)).otherwise(F.lit(0))


def rule_votes() -> dict[str, Column]:
    """The rules, over the columns of ``text_statistics``."""
    words, lines = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("n_lines"), F.lit(0))
    letters = F.nullif(F.col("word_chars"), F.lit(0))
    long_words = F.col("word_chars") / words
    return {
        "symbols": _vote(F.col("n_symbols") / words < 0.01, F.col("n_symbols") / words > 0.1),
        "plain_words": _vote(F.col("n_plain_words") / words > 0.9, F.col("n_plain_words") / words < 0.7),
        "capitals": _vote(F.col("n_capitals") / letters < 0.1, F.col("n_capitals") / letters > 0.3),
        "repeated_lines": _vote(F.lit(False), F.col("n_dup_lines") / lines > 0.3),
        "repeated_words": _vote(F.col("n_repeat_words") == 0, F.col("n_repeat_words") / words > 0.15),
        "vocabulary": _vote((F.col("n_distinct_words") / words > 0.4), (F.col("n_distinct_words") / words < 0.2) & (F.col("n_words") < 2000)),
        "word_length": _vote(F.lit(False), (long_words < 2.5) | (long_words > 12)),
        "length": _vote(F.col("n_words") >= 100, F.col("n_words") < 10),
    }


def _given(rule: str, rates: dict) -> Column:
    """Log-odds that a rule's vote adds."""
    odds = lambda v: F.log(F.lit(rates[GOOD][v]) / F.lit(rates[BAD][v]))
    return F.when(F.col(rule) == GOOD, odds(GOOD)).when(F.col(rule) == BAD, odds(BAD)).otherwise(odds(0))


def good_probability(rates: dict[str, dict], good: float) -> Column:
    """Probability that a text is good, from the columns of its votes."""
    odds = reduce(Column.__add__, (_given(rule, r) for rule, r in rates.items()), F.log(F.lit(good) / F.lit(1 - good)))
    return 1 / (1 + F.exp(-odds))


def estimate_rates(votes: DataFrame, rules: list[str]) -> tuple[dict[str, dict], float]:
    """How often each rule casts each vote among good and among bad texts, and the share of good texts.

    ``votes`` is reduced to its distinct combinations of votes first, of which
    there are at most 3 to the number of rules.
    """
    patterns = Stage(votes.sparkSession, "vote-patterns").write(votes.groupBy(*rules).agg(F.count("*").alias("_n")).coalesce(1))
    start = {y: {**START[y], 0: 1 - sum(START[y].values())} for y in (GOOD, BAD)}
    rates, good = {rule: start for rule in rules}, PRIOR_GOOD
    for _ in range(ROUNDS):
        weighed = patterns.withColumn("_good", F.col("_n") * good_probability(rates, good)).withColumn("_bad", F.col("_n") - F.col("_good"))
        sums = weighed.agg(F.sum("_good").alias("_g"), F.sum("_bad").alias("_b"), *(
            F.sum(F.when(F.col(rule) == v, F.col(c)).otherwise(0.0)).alias(f"{rule}{v}{c}")
            for rule in rules for v in (GOOD, BAD, 0) for c in ("_good", "_bad"))).first().asDict()
        total = {GOOD: sums["_g"] or 0.0, BAD: sums["_b"] or 0.0}
        held = PRIOR_WEIGHT * (total[GOOD] + total[BAD]) + 1
        new = {rule: {y: {v: ((sums[f"{rule}{v}{c}"] or 0.0) + held * start[y][v]) / (total[y] + held)
                          for v in (GOOD, BAD, 0)} for y, c in ((GOOD, "_good"), (BAD, "_bad"))} for rule in rules}
        moved = max(abs(new[r][y][v] - rates[r][y][v]) for r in rules for y in (GOOD, BAD) for v in (GOOD, BAD, 0))
        rates, good = new, (total[GOOD] + held * PRIOR_GOOD) / (total[GOOD] + total[BAD] + held)
        if moved < 1e-5:
            break
    return rates, good


def judge_texts(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, the statistics, every rule's vote and the probability ``good`` for each row of ``docs``.

    A null or empty text has no words; the rules on shares abstain on it.
    """
    rules = rule_votes()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    judged = Stage(docs.sparkSession, "votes").write(text_statistics(texts).select("*", *(v.alias(k) for k, v in rules.items())))
    return judged.withColumn("good", good_probability(*estimate_rates(judged, list(rules))))
