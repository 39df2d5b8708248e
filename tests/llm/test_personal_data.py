"""All addresses and numbers here are made up for the test."""

import random
import re

from pricebands.llm import personal_data as pii
from tests.llm.tables import ODD_TEXTS, documents

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def brute(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_luhn():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_pattern_spans_equal_the_patterns():
    r = random.Random(4)
    parts = ["@", "a", "b.c", ".", "1", "25", "4111 1111-1111 1111", "+1 (202) 555-0100", "10.0.0.255", "-", " ", "+", "a@b.com", "%"]
    for _ in range(20_000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(9)))
        assert pii.pattern_spans(text) == brute(text), text


def test_a_distant_repeat_is_found_through_its_links(spark):
    filler = "plain words without any number " * 30
    full = [f"call +1 (202) 555-01{i:02d} now {filler} write to me{i}@mail.example.com" for i in range(40)]
    numbers = [f"order 2025550{i:03d} shipped" for i in range(200)]
    repeat = f"mail x77@mail.example.com {filler} (x77@mail.example.com) {filler} 4111111111111111 4111111111111111"
    docs = documents(spark, [*full, *numbers, repeat])
    rows = pii.add_personal_data(docs).orderBy("doc_id").collect()
    assert all(r.spans == r.pattern_spans for r in rows[40:240])
    for row in rows:
        assert set(filter(None, row.pattern_spans.split(","))) <= set(row.spans.split(","))


def test_linked_tokens_agree():
    # The first token is unclear by itself; a link to one that a pattern labelled decides it.
    text = "5550100200 and later +1 555-010-0200 or 5550100200"
    graph = pii.Graph([text])
    unclear = {s: pii.np.log([0.5, 0.02, 0.02, 0.02, 0.44]) for s in graph.shapes}
    agree = pii.np.log(pii.np.full((5, 5), 0.01) + 0.95 * pii.np.eye(5))
    graph.links[1] = pii.np.array([[0, 1], [1, 2]])
    alone = pii.label_probabilities(pii.Graph(["5550100200"]), {"shapes": unclear, "next": 0 * agree, "same": agree})
    linked = pii.label_probabilities(graph, {"shapes": unclear, "next": 0 * agree, "same": agree})
    assert alone[0].argmax() == 0 and linked[0].argmax() == 4


def test_every_repeat_of_a_labelled_number_is_found(spark):
    filler = "plain words without any number " * 5
    repeats = f"call +1 (202) 555-0100 now {filler}" + f"or 555-0100 {filler}" * 50
    parts = f"part 773-0155 {filler}" * 50
    others = [f"call +1 (202) 555-{i:04d} or mail me{i}@mail.example.com about part 77{i % 10}-{i:04d}" for i in range(200, 600)]
    rows = pii.add_personal_data(documents(spark, [repeats, parts, *others])).orderBy("doc_id").collect()
    assert rows[0].n_phone == 1 and rows[0].redacted.count("[phone]") == 51 and "555-0100" not in rows[0].redacted
    assert rows[1].redacted == parts and all("part 77" in r.redacted for r in rows[2:])


def test_redaction_and_odd_texts(spark):
    texts = [*ODD_TEXTS, "to a.b@mail.example.com, +1 (202) 555-0100", "9" * 20_000 + ".1.1.1"]
    docs = documents(spark, texts).withColumnRenamed("source", "redacted")
    rows = pii.redact_documents(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows[:5]] == texts[:5]
    assert rows[8].text == "to [email], [phone]" and rows[8].n_chars == 19 and rows[8].redacted == "s"
    assert pii.redact_documents(docs.limit(0)).count() == 0


def test_there_are_few_shapes_however_many_tokens():
    r = random.Random(8)
    tokens = {"".join(r.choice("0123456789.-:/()@+abz_#") for _ in range(r.randrange(1, 40))) for _ in range(100_000)}
    assert len({pii.shape(t) for t in tokens}) < 5_000
    assert pii.shape("555-0100") == pii.shape("773-0155") != pii.shape("2024-05-03") != pii.shape("10.0.0.255")
