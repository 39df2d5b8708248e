import random

from pricebands.llm.spelling import count_words, near_words, spelling_groups
from tests.llm.tables import ODD_TEXTS, documents


def one_apart(word):
    """All strings over the letters below that differ from ``word`` by one edit."""
    letters = "abcdé"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def brute_force(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in one_apart(word) if w in counts)
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


def vocabulary(seed, size):
    r = random.Random(seed)
    return {"".join(r.choice("abcdé") for _ in range(r.randrange(1, 8))): r.choice([1, 1, 2, 3, 5, 8, 50, 400]) for _ in range(size)}


def test_groups_equal_comparing_all_words(spark):
    counts = vocabulary(1, 3_000)
    got = spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in got} == brute_force(counts)


def test_large_groups_are_split_without_losing_pairs(spark):
    counts = vocabulary(2, 1_000)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(near_words(words, block=7).collect()) == sorted(near_words(words).collect())


def test_words_are_counted_over_whole_texts(spark):
    texts = [*ODD_TEXTS, "Éclair éclair ÉCLAIR eclair", "éCLAIR Naïve-naïve naïve3naïve"]
    got = {r.word: r.n for r in count_words(documents(spark, texts), min_letters=1, min_count=1).collect()}
    assert got["a" * 50_000] == 1 and got["éclair"] == 2 and got["Éclair"] == 2 and got["naïve"] == 4
    assert {r.word: r.n for r in count_words(documents(spark, texts), min_letters=5, min_count=4).collect()}["naïve"] == 4


def test_empty_vocabulary(spark):
    assert spelling_groups(count_words(documents(spark, [None, "", "one two"]))).count() == 0
