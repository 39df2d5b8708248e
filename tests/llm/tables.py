"""Small document tables for the tests; every text in them is made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    rows = [(i, t, lang, "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n, words="amber birch cedar delta ember frost grove haven iris jade kelp lotus maple north".split()):
    """``n`` random words, unlikely to share long passages with another seed's."""
    r = random.Random(seed)
    return " ".join(r.choice(words) + r.choice("abcdefgh") for _ in range(n))


# Nothing, white space only, control characters, characters beyond the basic plane, one very long text.
ODD_TEXTS = [None, "", " \n\t ", "\x00\x1c\x85", "\U0001F600 Kelvin İx", "a" * 50_000, "7 " * 30_000, prose(0, 20_000)]
