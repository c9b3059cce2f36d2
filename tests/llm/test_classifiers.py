import random

from quarry.llm.compression_quality import quality_scores
from quarry.llm.language_mixture import fit_languages, identify_languages, with_known_language
from quarry.llm.samples import labelled_texts
from quarry.llm.toxicity import toxicity_scores

OTHER = ("ga", "lo", "qué", "ci", "ra", "bo", "ñe", "ja")


def test_toxicity_on_unseen_texts(spark, documents, prose):
    draw = random.Random(1)
    bad = [f"{stem}{end}" for stem in ("vlurg", "zokmat") for end in ("", "s", "ing", "er")]  # made-up insults
    texts = [prose(k, 80) + (" " + draw.choice(bad) + " the end" if k % 3 == 0 else "") for k in range(300)] + [None, ""]
    docs = documents(texts)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)], "doc_id bigint, toxic int")
    score = {r.id: r.score for r in toxicity_scores(docs, docs, labels).collect()}
    right = sum((score[k] >= 0.5) == (k % 3 == 0) for k in range(200, 300))
    assert right >= 97 and 0 <= score[300] == score[301] < 0.5


def test_quality_on_unseen_texts(spark, documents, prose):
    junk = lambda k: " ".join(w.upper() + "!!" for w in prose(k, 80).split())
    texts = [junk(k) if k % 3 == 0 else prose(k, 80) for k in range(300)] + [None, ""]
    docs = documents(texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)], "doc_id bigint, quality int")
    score = {r.id: r.score for r in quality_scores(docs, docs, labels).collect()}
    assert sum((score[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300)) >= 97
    assert 0 <= score[300] == score[301] <= 1


def test_languages_and_mixtures(documents, prose):
    texts = [prose(k, 60) if k % 2 else prose(k, 60, OTHER) for k in range(60)]
    docs = documents(texts, langs=["en" if k % 2 else "xx" for k in range(60)])
    model = fit_languages(labelled_texts(docs, docs, "lang", 25))
    asked = documents([prose(101, 50), prose(102, 50, OTHER), prose(103, 60) + " " + prose(104, 30, OTHER), None, "", "12 | 34"])
    got = {r.id: r for r in identify_languages(asked, model).collect()}
    assert [got[k].language for k in range(6)] == ["en", "xx", "en", "und", "und", "und"]
    assert abs(got[2].mixture["xx"] - 1 / 3) < 0.1 and set(got[0].mixture) == {"en"}
    assert sorted(r.doc_id for r in with_known_language(asked, model).collect()) == [0, 1, 2]


def test_sample_keeps_its_bound(documents, prose):
    docs = documents([prose(k, 3) for k in range(500)], langs=["a" if k % 10 else None for k in range(500)])
    assert labelled_texts(docs, docs, "lang", 40).count() == 40


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    docs = documents(["some text"])
    assert 0 <= toxicity_scores(docs, docs, none).first().score <= 1
    assert quality_scores(docs, docs, none).first().score == 0.5
    assert identify_languages(docs, fit_languages(labelled_texts(documents([]), documents([]), "lang", 9))).first().language == "und"
