"""Passages that repeat across documents, by a suffix tree grown over the cluster.

The suffixes of all documents would fill many times the space of the text, so
the tree is grown from the root and only where something repeats. Its nodes are
named by hashes of the words that lead to them. First, each passage of 50 words
stands under the smallest name among the ten-word prefixes inside it; a node
whose leaves all lie in one document is not grown further. The suffixes below
the other nodes then get the longer prefix of 50 words. Nodes at that depth with
leaves in several documents are the deep internal nodes, and neighbouring ones
together are the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.batches import as_bytes, pieces
from pricebands.session import checkpoint_root

PASSAGE_WORDS = 50
PREFIX_WORDS = 10


def joined_name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of the prefixes made of two shorter ones each."""
    out = (left ^ (right >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    return out ^ (out >> np.uint64(31))


def by_doubling(first: np.ndarray, length: int, join) -> np.ndarray:
    """For each position, ``join`` over the ``length`` values from there on, as far as they go."""
    out, done, power, size = None, 0, first, 1
    while True:
        if length & size:
            out = power if out is None else join(out[:len(out) - size], power[done:]) if len(out) > size else out[:0]
            done += size
        if done == length:
            return out
        power = join(power[:len(power) - size], power[size:]) if len(power) > size else power[:0]
        size *= 2


class Suffixes:
    """All suffixes of some texts that have at least one whole passage."""

    def __init__(self, texts: list[bytes], passage: int, prefix: int):
        digest, hashes, ends = xxhash.xxh64_intdigest, [], []
        for text in texts:
            hashes += map(digest, text.split())
            ends.append(len(hashes))
        words = np.array(hashes, np.uint64)
        text_of = np.repeat(np.arange(len(texts)), np.diff([0, *ends]))
        begins = np.array([0, *ends])[:-1]
        prefixes = by_doubling(words, prefix, joined_name)
        node = by_doubling(prefixes, passage - prefix + 1, np.minimum)
        whole = np.flatnonzero(text_of[:len(node)] == text_of[passage - 1:passage - 1 + len(node)])
        self.text_of, self.node = text_of[whole], node[whole].view(np.int64)
        self.start = whole - begins[self.text_of]
        self.name = by_doubling(words, passage, joined_name)[whole].view(np.int64)


def ranges(starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive numbers within a group: group, first number, and one past the last."""
    new = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(group) != 0))[:len(starts)])
    last = np.append(new[1:], len(starts)) - 1
    return group[new], starts[new], starts[last[:len(new)]] + 1


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id",
                      passage: int = PASSAGE_WORDS, prefix: int = PREFIX_WORDS) -> DataFrame:
    """``key`` and ``repeats`` (start, end): where passages begin that a document with a smaller key has too.

    Repeats found among the texts that a task holds together are settled there,
    so a passage in very many documents reaches the shuffle once per batch.
    """
    checkpoint_root(docs.sparkSession)

    def nodes(batches):
        for batch in batches:
            for part in pieces(batch, 1):
                found = Suffixes(as_bytes(part.column(1)), passage, prefix)
                rows = np.unique(np.stack([found.text_of, found.node]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows[0])), pa.array(rows[1])], [key, "node"])

    kind = docs.schema[key].dataType.simpleString()
    upper = docs.select(key, text).mapInArrow(nodes, f"`{key}` {kind}, node long").checkpoint()
    inner = upper.groupBy("node").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low < high")
    by_document = upper.join(inner.select("node"), "node").groupBy(key).agg(F.collect_list("node").alias("nodes"))

    def grow(batches):
        for batch in batches:
            for part in pieces(batch.filter(pc.is_valid(batch.column(2))), 1):
                found = Suffixes(as_bytes(part.column(1)), passage, prefix)
                inside = np.isin(found.node, part.column(2).flatten().to_numpy())
                owner = part.column(0).to_numpy(zero_copy_only=False)[found.text_of[inside]]
                node, name, start = found.node[inside], found.name[inside], found.start[inside]
                order = np.lexsort((start, owner, name, node))
                node, name, owner, start = node[order], name[order], owner[order], start[order]
                new = np.append(True, (np.diff(node) != 0) | (np.diff(name) != 0))[:len(node)]
                first = owner[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(node) else owner
                known = owner > first
                order = np.lexsort((start[known], owner[known]))
                known_owner, known_start, known_end = ranges(start[known][order], owner[known][order])
                open_ = np.flatnonzero(~known)
                spread = known_owner * 31 + known_start  # settled: any partition will do
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
                    (node[open_], spread), (name[open_], spread), (owner[open_], known_owner),
                    (start[open_], known_start), (start[open_] + 1, known_end),
                    (np.zeros(len(open_), bool), np.ones(len(spread), bool)))],
                    ["node", "name", key, "start", "end", "known"])

    # Texts are joined twice, here and by remove_repeats. As both are plain left joins on the same
    # columns, Spark moves the texts once and uses that exchange again.
    below = (docs.select(key, text).join(by_document, key, "left").select(key, text, "nodes")
             .mapInArrow(grow, f"node long, name long, `{key}` {kind}, start long, end long, known boolean"))
    first = F.min(F.when(~F.col("known"), F.col(key))).over(Window.partitionBy("node", "name"))
    repeats = below.withColumn("first", first).where(F.col("known") | (F.col("first") < F.col(key)))
    return repeats.groupBy(key).agg(F.collect_list(F.struct(F.col("start").cast("int"), F.col("end").cast("int"))).alias("repeats"))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id",
                   passage: int = PASSAGE_WORDS, prefix: int = PREFIX_WORDS) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept``, the words left of each text, joined by a space.

    A word goes if it lies in a passage of ``passage`` words that a document
    with a smaller key has too; passages are judged on the whole input, not on
    what is left. Null texts have no words, shorter texts no passages.
    """
    joined = docs.select(key, text).join(repeated_passages(docs, text, key, passage, prefix), key, "left")
    at = joined.columns.index("repeats")

    def cut(batches):
        for batch in batches:
            for part in pieces(batch, 1):
                rows = []
                for whole, found in zip(as_bytes(part.column(1)), part.column(at)):
                    words = whole.split()
                    if found.is_valid:
                        edges = found.values.flatten()
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, edges[0].to_numpy(), 1)
                        np.add.at(change, edges[1].to_numpy() + passage - 1, -1)
                        kept = [w for w, n in zip(words, np.cumsum(change).tolist()) if not n]
                    else:
                        kept = words
                    rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                counts = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts], [key, "n_words", "n_removed", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return joined.mapInArrow(cut, f"`{key}` {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark, root: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
