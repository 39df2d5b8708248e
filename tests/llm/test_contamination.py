import re

import pytest

from pricebands.llm import contamination
from tests.llm.tables import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(10, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                names.add(str(name))
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("block_words", [contamination.BLOCK_WORDS, 30])
def test_hits_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    long, other = prose(1, 40), prose(2, 25)
    items = [(3, long), (20, other), (100, other), (4, "Only Four Words, here"), (5, ""), (6, None), (7, "7"), (8, "z z " * 9)]
    texts = [*ODD_TEXTS, long, "x " + " ".join(long.split()[5:15]) + " y", " ".join(long.split()[5:14]), prose(3, 60),
             f"{other.upper()} and only; four-words HERE {long}", "z " * 40, "Only four words", long + " " + long]
    docs = documents(spark, texts).withColumnRenamed("source", "n_words")
    found = contamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        assert (row.n_words, row.hit_words, row.item_ids) == brute(texts[row.doc_id], items)


def test_clean_documents_stay(spark):
    item = prose(1, 20)
    docs = documents(spark, [prose(2, 50), f"{prose(3, 9)} {item}", None]).withColumnRenamed("source", "contaminated")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and [(r.doc_id, r.contaminated) for r in kept.collect()] == [(0, "s"), (2, "s")]
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert contamination.drop_contaminated(docs.limit(0), benchmark).count() == 0
