from corpus_pipeline import drop_near_duplicates, keep_known_languages


def test_texts_with_letters_stay_without_known_languages(spark, documents):
    docs = documents(["some words", "12 34", None, "да"], langs=[None] * 4)
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [0, 3]


def test_different_texts_that_share_an_id_stay(spark, documents, prose):
    one, two, three = (prose(k, 80) for k in range(3))
    docs = documents([one, two, one, three, three], [1, 1, 2, None, None])
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([one, two, three])
