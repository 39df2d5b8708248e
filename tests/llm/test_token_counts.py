from pricebands.llm.bpe import Encoder, load_ranks
from pricebands.llm.token_counts import add_line_tokens
from tests.llm.tables import ODD_TEXTS, documents


def test_each_token_counts_for_the_line_of_its_first_byte(spark):
    texts = [*ODD_TEXTS, "one two\nthree\n\n\n  four \xe9日\n", "\n", "a\n\n\nb"]
    encoder = Encoder(load_ranks())
    docs = documents(spark, texts).withColumnRenamed("source", "line_tokens")
    for row in add_line_tokens(docs).collect():
        data, at = (texts[row.doc_id] or "").encode(), 0
        want = [0] * max(1, len(data.splitlines()) if b"\x1c" not in data else 1)
        want = [0] * (data[:-1].count(b"\n") + 1)
        for token in encoder.encode(data.decode()).tolist():
            want[data[:at].count(b"\n")] += 1
            at += len(encoder.vocabulary.bytes_of[token])
        assert row.line_tokens == want
    assert add_line_tokens(docs.limit(0)).count() == 0
