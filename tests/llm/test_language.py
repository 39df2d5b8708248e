import os

from pricebands.llm import language
from tests.llm.tables import ODD_TEXTS, documents, prose


def test_held_out_documents_are_recognised(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = language.predicted_languages(spark, root).join(truth, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    labelled = documents(spark, [prose(i, 200) for i in range(5)], "en").union(
        documents(spark, [prose(i, 200, ["wort", "haus", "stra\xdfe", "kuchen", "gr\xfcn"]) for i in range(5)], "de"))
    known = language.learn_dictionaries(labelled)
    assert sorted(known) == ["de", "en"]
    rows = language.identify(documents(spark, ODD_TEXTS), known).collect()
    assert [r.lang_pred for r in rows[:4]] == ["und"] * 4 and all(r.rejected for r in rows[:4])
    assert rows[7].lang_pred == "en" and not rows[7].rejected
    assert [r.lang_pred for r in language.identify(documents(spark, ["\xbd \u2461 \xb2", "12_34"]), known).collect()] == ["und"] * 2
    assert language.learn_dictionaries(labelled.limit(0)) == {}
    assert language.identify(documents(spark, ["some words"]), {}).first().lang_pred == "und"


def test_clear_documents_stay_as_they_are(spark):
    german = ["wort", "haus", "stra\xdfe", "kuchen", "gr\xfcn"]
    docs = documents(spark, [prose(i, 200) for i in range(9)]).union(
        documents(spark, [prose(i, 200, german) for i in range(9)], "de")).union(documents(spark, [None, "12 34"]))
    docs = docs.withColumnRenamed("source", "rejected")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 18
    assert kept.where("rejected <> 's'").count() == 0


def test_a_language_of_few_texts_in_many_copies_is_known(spark):
    copies = documents(spark, [prose(i % 3, 200, ["wort", "haus", "stra\xdfe", "kuchen"]) for i in range(9_000)], "de")
    known = language.learn_dictionaries(copies.union(documents(spark, [prose(i, 200) for i in range(200)])))
    assert sorted(known) == ["de", "en"]
