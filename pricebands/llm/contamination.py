"""Benchmark passages in documents, found by winnowing.

A window of ``n`` words holds several shorter word runs, and the one with the
smallest hash is its fingerprint. Equal windows have equal fingerprints, so
each passage of at least ``n`` words that a document shares with a benchmark
item is found by joining fingerprints; a hit is then extended to the whole
window and compared word by word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.batches import add_columns, as_bytes, set_aside

WINDOW_WORDS = 10
RUN_WORDS = 5
# Words of benchmark items that are sent to the executors at once; further items take further passes.
BLOCK_WORDS = 300_000
# Lower-cases A-Z and turns ASCII characters that are neither letters nor digits into spaces.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def fold_words(text: bytes) -> list[bytes]:
    """Words of a text: runs of ASCII letters and digits, lower-cased, and of characters beyond ASCII."""
    return text.translate(FOLD).split()


def mixed(columns: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix of word numbers."""
    out = np.zeros(len(columns), np.uint64)
    for column in columns.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def fingerprints(windows: np.ndarray) -> np.ndarray:
    """The smallest hash among the word runs of each window."""
    run = min(RUN_WORDS, windows.shape[1])
    return np.min([mixed(windows[:, i:i + run]) for i in range(windows.shape[1] - run + 1)], axis=0)


class Passages:
    """Windows of a block of benchmark items, by length and fingerprint."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        holders: dict[int, dict[tuple, set]] = {}
        for name, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in fold_words(text))
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if ids else 0):
                holders.setdefault(size, {}).setdefault(ids[start:start + size], set()).add(name)
        self.lengths = {}
        for size, found in holders.items():
            windows = np.array(list(found), np.int64).reshape(-1, size)
            keys = mixed(windows)
            order = np.argsort(keys)
            names = [found[w] for w in map(tuple, windows[order].tolist())]
            self.lengths[size] = np.unique(fingerprints(windows)), keys[order], windows[order], names

    def search(self, texts: list[bytes]) -> tuple[list, list, list]:
        """For each text: its words, the ranges of words in windows found, and the items they are from."""
        get, ids, begins = self.numbers.get, [], []
        for text in texts:
            begins.append(len(ids))
            ids += [get(w, 0) for w in fold_words(text)]
            ids.append(0)  # no window reaches from one text into the next
        ids, begins = np.array(ids, np.int64), np.array(begins)
        unknown = np.append(0, np.cumsum(ids == 0))
        spans, names = [[] for _ in texts], [set() for _ in texts]
        for size, (prints, keys, windows, holders) in self.lengths.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else np.empty(0, int)
            for part in np.array_split(starts, len(starts) // 500_000 + 1):
                own = ids[part[:, None] + np.arange(size)]
                near = np.isin(fingerprints(own), prints) if len(part) else np.zeros(0, bool)
                part, own = part[near], own[near]
                at = np.minimum(np.searchsorted(keys, mixed(own)), len(keys) - 1)
                same = (windows[at] == own).all(axis=1)
                part, at = part[same], at[same]
                doc = np.searchsorted(begins, part, "right") - 1
                for d, w in set(zip(doc.tolist(), at.tolist())):
                    names[d] |= holders[w]
                for d, start in zip(doc.tolist(), (part - begins[doc]).tolist()):
                    if spans[d] and spans[d][-1]["start"] <= start <= spans[d][-1]["end"]:
                        spans[d][-1]["end"] = max(spans[d][-1]["end"], start + size)
                    else:
                        spans[d].append({"start": start, "end": start + size})
        return np.diff(np.append(begins, len(ids))) - 1, spans, [sorted(n) for n in names]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of
    a benchmark item, or of a whole shorter item. ``item_ids`` lists the items
    with such occurrences, sorted as text. Null texts have no words; items
    without words never occur. The benchmark is split into blocks of bounded
    size, so documents are never shuffled and any benchmark fits; each block is
    one more step over the same rows.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // (6 * BLOCK_WORDS) + 1
    found, spans, names = docs, [], []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(
            Passages([(r[0], r[1].encode()) for r in part.distinct().collect()], window))

        def make(shared=shared):
            return lambda texts: list(shared.value.search(as_bytes(texts)))
        spans.append(f"_spans_{block}")
        names.append(f"_items_{block}")
        found = add_columns(found, text, f"n_words long, {spans[-1]} array<struct<start:int,end:int>>, {names[-1]} array<string>", make)
    # The ranges of all blocks and lengths overlap; in order of their start, each word counts once.
    ranges = F.array_sort(F.flatten(F.array(*spans)))
    covered = F.aggregate(
        ranges, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda a, r: F.struct((a["words"] + F.greatest(F.lit(0), r["end"] - F.greatest(a["end"], r["start"]))).alias("words"),
                              F.greatest(a["end"], r["end"]).alias("end")))["words"]
    return (found.withColumn("hit_words", covered.cast("long"))
            .withColumn("item_ids", F.array_sort(F.array_distinct(F.flatten(F.array(*names)))))
            .withColumn("contaminated", F.col("hit_words") > 0).drop(*spans, *names))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    rows, names = set_aside(docs)
    found = find_passages(rows, benchmark, names["text"])
    return found.where("not contaminated").select(rows.columns).toDF(*docs.columns)


def contaminated_documents(spark, root: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.col("hit_words").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
