"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one token that can end its encoding.
Storing that token per prefix gives the encoding of the whole string by walking
back from its end, lets text be appended without encoding the start again, and
limits the work after an edit to its neighbourhood. A candidate token is valid
after another one if no merge ever joins bytes across their boundary.
"""

from __future__ import annotations

import base64
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.batches import add_columns, as_strings

# The published split pattern of the vocabulary: each match is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Distinct words whose encoding a task remembers before it starts afresh.
MEMO_WORDS = 250_000
# Longer matches of the split pattern get a prefix table of their own.
SHORT_BYTES = 64
MEMO_PAIRS = 500_000


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to id, from a rank file; by default that in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """The tokens and the test whether one may follow another."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        # The longest token that ends in the same three bytes; shorter tokens need no entry.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 2))
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._halves: dict[bytes, tuple[bytes, bytes]] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self.known: dict[int, bool] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes ``token``."""
        if token not in self._halves:
            rank, parts = self.ranks[token], [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                pairs = [self.ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
                i = pairs.index(min(pairs))
                if pairs[i] >= rank:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            # A token that merges never reach is only used for a whole match of the split pattern.
            self._halves[token] = (parts[0], token[len(parts[0]):])
        return self._halves[token]

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """Parts that lie at one edge of ``token`` while it grows, each with the rank that ends it."""
        found = self._edges.get((token, side))
        if found is None:
            found, part, ends = [], self.bytes_of[token], float("inf")
            while True:
                found.append((part, ends))
                if len(part) == 1:
                    break
                ends = self.ranks.get(part, -1)
                part = self.halves(part)[side]
            self._edges[token, side] = found
        return found

    def fits(self, left: int, right: int) -> bool:
        """True if ``right`` can follow ``left``: no merge crosses their boundary.

        A merge across would need both parts to be there when its turn comes.
        Of equal merges the leftmost goes first, hence the two comparisons.
        """
        if len(self.known) >= MEMO_PAIRS:
            self.known.clear()
        ranks, rights, found = self.ranks.get, self.edge(right, 0), True
        for a, a_ends in self.edge(left, 1):
            for b, b_ends in rights:
                rank = ranks(a + b)
                if rank is not None and rank < a_ends and rank <= b_ends:
                    found = False
        self.known[left << 32 | right] = found
        return found


class PrefixTable:
    """One byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _extend(self, more: int) -> None:
        """Adds the last tokens of the next ``more`` prefixes, trying the longest token first."""
        ranks, data, last, known = self.vocabulary.ranks.get, self.data, self.last, self.vocabulary.known.get
        longest, fits = self.vocabulary.longest, self.vocabulary.fits
        for end in range(len(last), len(last) + more):
            start = end - longest if end > longest else 0
            while True:
                token = ranks(data[start:end])
                if token is not None:
                    if not start:
                        break
                    fit = known(last[start] << 32 | token)
                    if fit or fit is None and fits(last[start], token):
                        break
                start += 1
            last.append(token)

    def append(self, more: bytes) -> None:
        """Extends the string; what is stored for earlier prefixes stays as it is."""
        self.data += more
        self._extend(len(more))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Replaces bytes ``start`` to ``end`` and returns how many prefixes were worked out again.

        After the edit, an entry depends only on entries at most one token
        length back. Once that many in a row equal the old ones, the rest does.
        """
        old, self.data = self.last, self.data[:start] + new + self.data[end:]
        shift, same = end - start - len(new), 0
        self.last = old[:start + 1]
        for at in range(start + 1, len(self.data) + 1):
            self._extend(1)
            same = same + 1 if at > start + len(new) and self.last[at] == old[at + shift] else 0
            if same >= self.vocabulary.longest:
                self.last += old[at + shift + 1:]
                return at - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.bytes_of[self.last[end]])
        return out[::-1]


class _Memo(dict):
    """Remembers results by key and works out what is missing."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[key] = made = self.work(key)
        return made


class Encoder:
    """Encodes and decodes whole texts.

    A copy sent to another process takes the ranks along, not what is remembered.
    As a broadcast value, one encoder serves all tasks of a Python worker.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.vocabulary = Vocabulary(ranks)
        self.split = regex.compile(pattern)
        # Words share the last tokens of their common beginnings; only prefixes that matter are filled in.
        self.last = _Memo(self._last_token)
        # The pattern always cuts before a space that a non-space follows, so texts are cut
        # there first and most words are found in the memo without matching the pattern.
        self.odd_space = regex.compile(r" (?:\s|$)")
        self.cut = regex.compile(r"(?= \S)", regex.V1)
        self.matches = _Memo(self._encode_match)
        self.words = _Memo(self._encode_run)
        self.spaced = _Memo(self._encode_spaced)

    def __reduce__(self):
        return Encoder, (self.vocabulary.ranks, self.split.pattern)

    def _last_token(self, prefix: bytes) -> int:
        ranks, known, fits = self.vocabulary.ranks.get, self.vocabulary.known.get, self.vocabulary.fits
        end = len(prefix)
        for start in range(max(0, end - self.vocabulary.reach.get(prefix[-3:], 2)), end):
            token = ranks(prefix[start:])
            if token is not None:
                if not start:
                    return token
                before = self.last[prefix[:start]]
                fit = known(before << 32 | token)
                if fit or fit is None and fits(before, token):
                    return token
        raise ValueError("the vocabulary lacks a single byte")

    def _encode_match(self, match: str) -> bytes:
        data = match.encode()
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            return array("i", (whole,)).tobytes()
        if len(data) > SHORT_BYTES:
            return array("i", PrefixTable(self.vocabulary, data).tokens()).tobytes()
        ids = array("i")
        while data:
            ids.append(token := self.last[data])
            data = data[:-len(self.vocabulary.bytes_of[token])]
        ids.reverse()
        return ids.tobytes()

    def _encode_run(self, run: str) -> bytes:
        return b"".join([self.matches[m] for m in self.split.findall(run)])

    def _encode_spaced(self, word: str) -> bytes:
        """A space and a word; letters alone are one match."""
        return self._encode_match(" " + word) if word.isalpha() else self._encode_run(" " + word)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, each match of the split pattern encoded on its own."""
        if not text:
            return np.empty(0, np.int32)
        if self.odd_space.search(text):
            found = map(self.words.__getitem__, self.cut.split(text))
        else:
            first, *rest = text.split(" ")
            found = [self.words[first], *map(self.spaced.__getitem__, rest)]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids))


def list_column(arrays: list[np.ndarray]) -> pa.Array:
    """A column of integer lists from one array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.empty(0, np.int32)]))


def encode_documents(docs: DataFrame, text: str = "text", ranks_path: str | None = None,
                     ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids``.

    A null or empty text has no ids. The rank file is read once on the driver
    and sent to the executors; its size is that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(load_ranks(ranks_path)))

    def make():
        encode = shared.value.encode
        return lambda texts: [list_column([encode(t) for t in as_strings(texts)])]

    return add_columns(docs, text, f"`{ids}` array<int>", make)


def decode_documents(docs: DataFrame, ids: str = "token_ids", ranks_path: str | None = None,
                     data: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in column ``ids`` stand for; null ids give no bytes.

    Spark looks the tokens up itself, as hex digits, so that no second Python worker
    runs beside each one that encodes.
    """
    tokens = sorted(load_ranks(ranks_path).items(), key=lambda x: x[1])
    table = F.split(F.lit(" ".join(token.hex() for token, _ in tokens)), " ")
    digits = F.array_join(F.transform(F.col(f"`{ids}`"), lambda i: F.element_at(table, i + 1)), "")
    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != data.lower()),
                       F.unhex(F.coalesce(digits, F.lit(""))).alias(data))


def round_trip_digests(spark, root: str) -> DataFrame:
    """Encodes every document and decodes its ids, reporting digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a space)
    and decoded_sha256 (of the decoded bytes, which equal the text's).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs).select("doc_id", "token_ids"))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
