import hashlib
import random

import pytest
import tiktoken

from pricebands.llm.bpe import SPLIT, Encoder, PrefixTable, decode_documents, encode_documents, load_ranks
from tests.llm.tables import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def ranks():
    return load_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(ranks, library):
    encoder, r = Encoder(ranks), random.Random(1)
    texts = ["".join(r.choice(" \n\tab'sstT\xe9日9.! \x1c\U0001F642") for _ in range(r.randrange(60))) for _ in range(3000)]
    for text in texts + [t or "" for t in ODD_TEXTS]:
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)


def test_append_and_replace_equal_encoding_anew(ranks):
    vocabulary, r = Encoder(ranks).vocabulary, random.Random(2)
    for _ in range(200):
        whole = bytes(r.choice(b"theaning or") for _ in range(60))
        cut = r.randrange(60)
        table = PrefixTable(vocabulary, whole[:cut])
        table.append(whole[cut:])
        assert table.tokens() == PrefixTable(vocabulary, whole).tokens()
        start = r.randrange(60)
        end, new = r.randrange(start, 60), bytes(r.choice(b"tion") for _ in range(r.randrange(5)))
        table.replace(start, end, new)
        assert table.last == PrefixTable(vocabulary, whole[:start] + new + whole[end:]).last


def test_replace_works_only_near_the_edit(ranks):
    table = PrefixTable(Encoder(ranks).vocabulary, b"the cat sat on a mat. " * 500)
    assert table.replace(100, 101, b"x") < 1_000


def test_documents_round_trip(spark):
    docs = documents(spark, [*ODD_TEXTS, "same", "same"]).withColumnRenamed("source", "TOKEN_IDS")
    rows = decode_documents(encode_documents(docs)).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for row in rows:
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256((row.text or "").encode()).digest()
    assert encode_documents(docs.limit(0)).count() == 0


def test_rows_without_tokens_decode_to_nothing(spark):
    rows = decode_documents(encode_documents(documents(spark, [None, ""]).coalesce(1))).collect()
    assert [bytes(r.decoded) for r in rows] == [b"", b""]


def test_decoding_starts_no_python_workers(spark):
    """They would take memory beside the workers that encode."""
    coded = spark.createDataFrame([(1, [0, 1])], "doc_id long, token_ids array<int>")
    plan = decode_documents(coded)._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" not in plan and "Python" not in plan
