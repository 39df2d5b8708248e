import random

import pytest

from pricebands.llm.substrings import remove_repeats
from tests.llm.tables import ODD_TEXTS, documents, prose


def brute(texts, size):
    first, out = {}, {}
    for doc, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - size + 1):
            if first.setdefault(tuple(words[i:i + size]), doc) < doc:
                gone |= set(range(i, i + size))
        out[doc] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


@pytest.mark.parametrize("size, prefix", [(50, 10), (7, 3), (4, 4)])
def test_removed_words_equal_brute_force(spark, size, prefix):
    r, shared = random.Random(7), [prose(s, 80) for s in range(3)]
    texts = [*ODD_TEXTS, prose(9, 60), prose(9, 60), prose(9, 49), prose(9, 49)]
    texts += [f"{prose(100 + i, r.randrange(30))} {' '.join(r.choice(shared).split()[r.randrange(40):])}\n{prose(200 + i, 9)}" for i in range(60)]
    texts += [" ".join(r.choice("ab") for _ in range(r.randrange(70))) for _ in range(30)]
    docs = documents(spark, texts).withColumnRenamed("source", "repeats").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, passage=size, prefix=prefix).collect()}
    assert got == brute(texts, size)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, ["x"]).limit(0)).count() == 0
