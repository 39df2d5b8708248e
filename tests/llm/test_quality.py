import base64
import collections
import random
import re
import string

from pricebands.llm import quality
from tests.llm.tables import ODD_TEXTS, documents, prose


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    count = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if count[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts_equal_brute_force(spark):
    r = random.Random(5)
    texts = ODD_TEXTS + ["".join(r.choice(["a ", "b ", "\xe9c ", "\n", "# ", "a b c "]) for _ in range(r.randrange(90))) for _ in range(300)]
    docs = documents(spark, texts).withColumnRenamed("source", "Kept")
    for row in quality.add_quality(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == brute(texts[row.doc_id])
    assert quality.add_quality(docs.limit(0)).count() == 0


def test_prose_is_kept_and_repetitive_or_random_text_is_not(spark):
    r = random.Random(6)
    letters = "eeeettaaooiinnsshhrrddllcumwfgypbvk"
    vocabulary = ["".join(r.choice(letters) for _ in range(r.randrange(2, 10))) for _ in range(3_000)]
    noise = " ".join("".join(map(chr, r.choices(range(48, 123), k=60))) for _ in range(400))
    part = " ".join(f"item {i % 9} of{i % 7} the{i % 5} list{i % 4}" for i in range(900))
    texts = [prose(2, 100), prose(3, 5_000, vocabulary), "so it goes on " * 200, prose(1, 300) + part, prose(4, 20), noise]
    kept = [x.kept for x in quality.add_quality(documents(spark, texts)).collect()]
    assert kept == [True, True, False, False, False, False]


def test_encoded_and_random_text_is_not_kept_at_any_length(spark):
    # Base64 lines and random words, made up for the test.
    r = random.Random(7)
    encoded = base64.encodebytes(r.randbytes(30_000)).decode()
    noise = " ".join("".join(r.choices(string.ascii_letters + string.digits, k=8)) for _ in range(20_000))
    vocabulary = ["".join(r.choices("eeeettaaooiinnsshhrrddllcumwfgypbvk", k=r.randrange(1, 8))) for _ in range(3_000)]
    sound = [prose(i, n, vocabulary) for i, n in enumerate((60, 100, 200, 600, 2_000))]
    bad = [noise[:n] for n in (460, 499, 700, 999, 1_000, 2_000, 2_999, 4_000, 9_500, 100_000)]
    bad += [encoded[:n] for n in (4_000, 9_500, 30_000)] + [prose(8, 1_600, vocabulary) + encoded[:30_000]]
    rows = quality.add_quality(documents(spark, sound + bad)).orderBy("doc_id").collect()
    assert [x.kept for x in rows] == [True] * len(sound) + [False] * len(bad)
    assert rows[-1].n_bad_chunks >= 14


def test_the_end_of_a_text_is_checked_too(spark):
    # Random characters, made up for the test.
    r = random.Random(9)
    vocabulary = ["".join(r.choices("eeeettaaooiinnsshhrrddllcumwfgypbvk", k=r.randrange(1, 8))) for _ in range(100)]
    sound = prose(1, 1_000, vocabulary)
    noise = "".join(r.choices(string.ascii_letters + string.digits, k=1_897))
    rows = quality.add_quality(documents(spark, [sound[:3_897], sound[:2_000] + noise])).orderBy("doc_id").collect()
    assert [(x.kept, x.n_bad_chunks) for x in rows] == [(True, 0), (False, 1)]
    assert rows[1].compression_ratio > 1.5


def test_the_same_text_gets_the_same_verdict_in_any_script(spark):
    # Made-up prose and noise; other scripts replace each letter by one of theirs.
    r = random.Random(11)
    vocabulary = ["".join(r.choices("eeeettaaooiinnsshhrrddllcumwfgypbvk", k=r.randrange(1, 8))) for _ in range(3_000)]
    noise = " ".join("".join(r.choices(string.ascii_letters + string.digits, k=8)) for _ in range(2_000))
    texts = [prose(i, n, vocabulary) for i, n in enumerate((60, 100, 200, 300, 600, 1_000, 4_000))]
    texts += [noise[:n] for n in (460, 1_000, 4_000, 18_000)] + ["so it goes on " * 200]
    verdicts = [True] * 7 + [False] * 5
    for first in (ord("a"), 0x430, 0x3B1, 0x915, 0x4E00):  # Latin, Cyrillic, Greek, Devanagari, Chinese
        script = {ord(c): chr(first + i) for i, c in enumerate(string.ascii_lowercase)}
        script |= {ord(c): chr(first + 26 + i) for i, c in enumerate(string.ascii_uppercase)} if first > 0x7F else {}
        rows = quality.add_quality(documents(spark, [t.translate(script) for t in texts])).orderBy("doc_id").collect()
        assert [x.kept for x in rows] == verdicts, hex(first)
