"""Groups spelling variants: which words of a vocabulary differ by one letter, and which form each stands for.

Two words with at most one letter inserted, deleted or replaced share their
first or their last half. Words that share a half are compared through bitsets,
one per position and letter, with one bit per word. Reading a word letter by
letter then updates the set of words that agree with it so far and the sets of
those that differ once, all words at a time.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.batches import as_bytes, pieces
from pricebands.session import stored

# Runs of A-Z, a-z and U+00C0 to U+00FF, in UTF-8.
RUNS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
# Distinct words that a task counts before it hands on what it has.
COUNTED_WORDS = 300_000
# Words with one bit each in the same bitsets; a larger group has several sets, each read by all its words.
BLOCK = 16_384
FOUND = "word string, n long, n_near long, form_n long, form string"


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word``, ``n``: letter runs of all texts with only A-Z lower-cased, and how often each occurs.

    Words with fewer than ``min_letters`` code points or ``min_count`` places are
    left out. A null text has no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def handed_on():
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for part in pieces(batch, 0):
                for data in as_bytes(part.column(0)):
                    counts.update(RUNS.findall(data.lower()))
                if len(counts) > COUNTED_WORDS:
                    yield handed_on()
        yield handed_on()

    return (docs.select(text).mapInArrow(run, "word string, n long").where(F.char_length("word") >= min_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class PositionIndex:
    """Bitsets over a list of words: bit i of ``at[p][c]`` says that word i has letter c at position p."""

    def __init__(self, words: list[str]):
        self.at: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        self.of_length: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            bit = 1 << i
            self.of_length[len(word)] |= bit
            for p, letter in enumerate(word):
                self.at[p][letter] |= bit

    def near(self, word: str) -> tuple[int, int]:
        """Bitsets of the words that replace one letter of ``word`` and of those that insert one."""
        same = self.of_length[len(word)] | self.of_length[len(word) + 1]  # no difference so far
        replaced = inserted = 0
        here = self.at[0]
        for p, letter in enumerate(word):
            after, agree = self.at[p + 1], here.get(letter, 0)
            inserted = (inserted | same) & after.get(letter, 0)
            replaced = replaced & agree | same & ~agree
            same &= agree
            if not (same or replaced or inserted):
                return 0, 0
            here = after
        return replaced & self.of_length[len(word)], (inserted | same) & self.of_length[len(word) + 1]


def bits(found: int) -> Iterator[int]:
    while found:
        low = found & -found
        yield low.bit_length() - 1
        found ^= low


def _near_in_group(key: str, rows: list[tuple[str, int, bool]]) -> Iterator[tuple[str, int, int, int, str]]:
    """Per word of one group: its count, how many words are near it, and the best of them.

    ``key`` is the shorter length of the pairs looked for, the side that the
    words share, and the shared letters. Pairs that share both sides are left to
    the group of the first one.
    """
    shorter, side = re.match(r"(\d+)(.)", key).groups()
    half, shorter = int(shorter) // 2, int(shorter)
    indexed = [(word, n) for word, n, is_indexed in rows if is_indexed]
    index = PositionIndex([word for word, _ in indexed])
    found: dict[str, list] = {}

    def add(word, n, other, other_n):
        rank = (-other_n, other)
        entry = found.setdefault(word, [n, 0, rank])
        entry[1] += 1
        entry[2] = min(entry[2], rank)

    for word, n, _ in rows:
        if len(word) != shorter:
            continue
        replaced, inserted = index.near(word)
        for i in bits(replaced | inserted):
            other, other_n = indexed[i]
            if side == "<" or other[:half] != word[:half]:
                add(word, n, other, other_n)
                if len(other) > shorter:
                    add(other, other_n, word, n)
    for word, (n, count, (best_n, best)) in found.items():
        yield word, n, count, -best_n, best


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the words of each group; the rows of a group follow each other."""
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    out = []
    for (key, _), group in groupby(rows(), key=lambda r: r[:2]):
        members = [r[2:] for r in group]
        if len(members) > 1:
            out.extend(_near_in_group(key, members))
        if len(out) > 50_000:
            yield _table(out)
            out = []
    yield _table(out)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    names = ["word", "n", "n_near", "form_n", "form"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each of ``words`` (``word``, ``n``, each once) with a near word: how many, and the most frequent one.

    Returns ``word``, ``n_near``, ``form``, ``form_n``; of equally frequent near
    words the first in code-point order is taken. A group of more than ``block``
    words is indexed in several tasks, so no group has to fit into one.
    """
    length = F.char_length("word")

    def keys(shorter):
        half = F.floor(shorter / 2).cast("int")
        label = shorter.cast("string")
        return [F.concat(label, F.lit("<"), F.substring("word", F.lit(1), half)),
                F.concat(label, F.lit(">"), F.substring("word", length - (shorter - half) + 1, shorter - half))]

    posted = words.select(F.explode(F.array(*keys(length), *keys(length - 1))).alias("key"), "word", "n")
    large = (posted.groupBy("key").count().where(F.col("count") > block)
             .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    dealt = (posted.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .select("key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "word", "n",
                     F.pmod(F.xxhash64("word"), "blocks").alias("home"))
             .select("key", "block", "word", "n", (F.col("home") == F.col("block")).alias("indexed")))
    found = (dealt.repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(_search, FOUND))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def spelling_groups(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) with the more frequent word it is a variant of.

    ``form`` is the most frequent near word if it occurs at least ``ratio`` (over
    1) times as often, else null; ``root`` is where the forms lead in the end.
    Counts grow along each chain of forms, so a chain has at most logarithmic
    length, and each step below doubles the stretch of it that is known.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words)
    is_form = F.col("form_n") >= ratio * F.col("n")
    graded = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")),
        "variants")
    roots = graded.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(onward, "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                      "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return graded.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
