"""Language profiles: accuracy on texts they were not learned from, and odd rows."""

from pyspark.sql import functions as F

from stockroom.llm import language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    found = language.identify_language(docs.where(language.held_out()), profiles)
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.99


def test_odd_rows(spark, odd_docs, odd_texts):
    train = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"),
                                   ("le chat", None)], "text string, lang string")
    profiles = language.learn_profiles(train)
    assert profiles.languages == ["de", "en"]
    rows = language.identify_language(odd_docs, profiles).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        if any(c.isalpha() for c in odd_texts[row.doc_id] or ""):
            assert row.lang_pred in ("de", "en") and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert row.fingerprint == "x"


def test_nothing_to_learn_from(odd_docs, no_docs):
    profiles = language.learn_profiles(no_docs)
    assert {r.lang_pred for r in language.identify_language(odd_docs, profiles).collect()} == {"und"}
    assert language.identify_language(no_docs, profiles).count() == 0
