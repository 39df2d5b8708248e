"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

A fingerprint holds the majority bits of a text's shingle hashes. To find all
fingerprints within a few bits of each other, the index has upper nodes that
share a masked bit pattern: two fingerprints that differ in at most ``d`` bits
agree on all but ``d`` of ``d + 4`` bit blocks, so they meet below at least one
node. Below a node the fingerprints are sorted by Gray rank, which puts similar
patterns side by side, and halved again and again. Each half knows the bits
that all its members share; two halves whose shared bits already differ too
often are dropped as a whole.
"""

from __future__ import annotations

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.batches import add_columns, as_bytes
from pricebands.llm.components import components
from pricebands.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Pairs of nodes that a task compares at once.
FRONTIER = 500_000


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Majority bits over the XXH64 of all word shingles of a text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, HASH_SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS,
                     name: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a signed 64-bit number."""
    def make():
        return lambda texts: [np.array([fingerprint(t, shingle) for t in as_bytes(texts)],
                                       np.uint64).view(np.int64)]
    return add_columns(docs, text, f"`{name}` long", make)


def upper_masks(max_bits: int) -> list[int]:
    """Signed masks of which at least one hides every difference of up to ``max_bits`` bits."""
    cuts = [round(i * 64 / (max_bits + 4)) for i in range(max_bits + 5)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(blocks, 4)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def gray_rank(bits: F.Column) -> F.Column:
    """Place of a bit pattern in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def unite(labels: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of the positions ``one[i]`` and ``two[i]``; the smallest label wins."""
    while True:
        a, b = labels[one], labels[two]
        differ = a != b
        if not differ.any():
            return labels
        one, two, a, b = one[differ], two[differ], a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, lower := labels[labels]):
            labels = lower


def link_below(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of one that it is linked to, directly or through others.

    ``starts`` are the first positions of the upper nodes; the fingerprints
    below each are in Gray order.
    """
    levels, bounds = [], np.append(starts, len(prints))
    while True:
        low, size = bounds[:-1], np.diff(bounds)
        shared = np.bitwise_and.reduceat(prints, low), ~np.bitwise_or.reduceat(prints, low)
        halved = size > 1
        first = np.cumsum(1 + halved) - 1 - halved
        levels.append((*shared, first, halved))
        if not halved.any():
            break
        bounds = np.sort(np.concatenate([bounds, (low + size // 2)[halved]]))
    labels = np.arange(len(prints))
    nodes = np.arange(len(starts))
    todo = [(0, nodes, nodes)]
    while todo:
        level, one, two = todo.pop()
        if len(one) > FRONTIER:
            half = len(one) // 2
            todo += [(level, one[:half], two[:half]), (level, one[half:], two[half:])]
            continue
        ones, zeros, first, halved = levels[level]
        apart = np.bitwise_count(ones[one] & zeros[two] | zeros[one] & ones[two])
        one, two = one[apart <= max_bits], two[apart <= max_bits]
        if level == len(levels) - 1:
            labels = unite(labels, one, two)
            continue
        a, b, a2, b2 = first[one], first[two], halved[one], halved[two]
        pairs = [(a, b), (a[b2], b[b2] + 1), (a[a2 & b2] + 1, b[a2 & b2] + 1)]
        other = a2 & (one != two)
        pairs.append((a[other] + 1, b[other]))
        one, two = (np.concatenate(x) for x in zip(*pairs))
        if len(one):
            todo.append((level + 1, one, two))
    return labels


def similar_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between ids that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has columns ``simhash`` (distinct) and ``id``. Every linked pair
    is connected by the result, not listed in it: a node gives at most one link
    for each member. With the default limit 42 bits are equal below a node,
    so it has at most 2^22 members, whatever the size of the input.
    """
    masks = F.array(*(F.lit(m) for m in upper_masks(max_bits)))
    nodes = prints.select("simhash", "id", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("simhash").bitwiseAND(F.col("bits")).alias("pattern"), "simhash", "id")
    nodes = nodes.repartition("mask", "pattern").sortWithinPartitions(
        "mask", "pattern", gray_rank(F.col("simhash")))

    def run(batches):
        held = [np.empty(0, np.int64)] * 4
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            mask, pattern, simhash, ids = held
            new = np.flatnonzero((np.diff(mask) != 0) | (np.diff(pattern) != 0)) + 1
            end = len(mask) if batch is None else new[-1] if len(new) else 0
            if end:
                starts = np.concatenate([[0], new[new < end]])
                many = np.diff(np.append(starts, end)) > 1
                rows = np.repeat(many, np.diff(np.append(starts, end)))
                some, own = simhash[:end][rows].view(np.uint64), ids[:end][rows]
                if len(some):
                    sizes = np.diff(np.append(starts, end))[many]
                    to = link_below(some, np.cumsum(sizes) - sizes, max_bits)
                    moved = to != np.arange(len(to))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[moved]), pa.array(own[to[moved]])], ["a", "b"])
                held = [h[end:] for h in held]

    return nodes.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``simhash`` and ``component_id`` for each document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key reachable over links, a
    document's own included. Texts without words (null too) have fingerprint 0
    and are linked like any other. Equal fingerprints are reduced to one row
    before the search, so copies are never paired with each other.
    """
    checkpoint_root(docs.sparkSession)
    prints = add_fingerprints(docs.select(key, text), text, shingle).select(key, "simhash").checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min(key).alias("id"))
    linked = components(similar_links(distinct, max_bits))
    groups = (distinct.join(linked, distinct["id"] == linked["a"], "left")
              .select("simhash", F.coalesce("b", "id").alias("component_id")))
    return prints.join(groups, "simhash").select(key, "simhash", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Of each group of near-duplicate documents the one with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def duplicate_components(spark, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")
