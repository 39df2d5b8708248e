"""The whole chain over a small corpus; its texts, address and benchmark item are made up for the test."""

import tiktoken

import corpus_pipeline
from pricebands.llm.bpe import SPLIT, load_ranks
from tests.llm.tables import documents, prose

GERMAN = ["wort", "haus", "stra\xdfe", "kuchen", "gr\xfcn"]


def test_each_stage_drops_or_changes_what_it_should(spark, tmp_path):
    item = "which of these seven rivers flows north into the cold sea"
    english, german = [prose(i, 150) for i in range(12)], [prose(i, 150, GERMAN) for i in range(12)]
    odd = [None, "12 34", english[0], english[1] + " ", f"{english[2]} {item} {prose(50, 20)}",
           f"{prose(60, 150)} a.b@mail.example.com {prose(61, 20)}"]
    docs = documents(spark, english + german + odd).selectExpr(
        "doc_id", "text", "CASE WHEN doc_id BETWEEN 12 AND 23 THEN 'de' ELSE 'en' END AS lang", "source", "n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = [*range(24), 29]
    assert sorted(rows) == kept and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows.values())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=load_ranks(), special_tokens={})
    texts = english + german + odd
    assert all(library.decode(rows[i].token_ids) == texts[i].replace("a.b@mail.example.com", "[email]") for i in kept)


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
