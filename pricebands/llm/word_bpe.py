"""BPE with word ends, joining the encodings of halves as a tree.

Text is split into letter runs, digits and signs; most of these are short and
met before. A long run is cut in two, each half is encoded on its own, and a
window around the cut is encoded again. The window grows until its first and
last token are those that the halves had there. From then on no merge could
reach across its edges, so the result is exactly the encoding of the whole run.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricebands.llm.batches import add_columns, as_strings
from pricebands.llm.bpe import list_column

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Longer runs are halved; merging a run directly takes time with the square of its length.
PIECE = 32
MEMO_WORDS = 250_000
# Rows that are decoded together.
ROWS_AT_ONCE = 500
# The file's split pattern for lower-case ASCII without white space.
ASCII_RUNS = "'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+"
# Python counts these four control characters as white space, the tokenizer does not.
FALSE_SPACES = re.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"[\s--\x1c-\x1f]+", regex.V1)


class WordEncoder:
    """Encodes whole texts by the merges of a tokenizer file.

    The file's own normalizer and splitter prepare each distinct word, so that
    they know the same version of Unicode. They must drop white space and give
    words in letters that are all in the vocabulary, with and without a word end.
    """

    def __init__(self, file: str):
        self.file, tokenizer = file, json.loads(file)
        parts = Tokenizer.from_str(file)
        self.normalize, self.split = parts.normalizer.normalize_str, parts.pre_tokenizer.pre_tokenize_str
        self.vocab = vocab = tokenizer["model"]["vocab"]
        # Two ids in one number lead to the merge's rank and the id it makes, also in one number.
        self.merges: dict[int, int] = {}
        for rank, (a, b) in enumerate(tokenizer["model"]["merges"]):
            self.merges[vocab[a] << 32 | vocab[b]] = rank << 32 | vocab[a + b]
        self.tokens = {i: token for token, i in vocab.items()}
        self.width = {i: len(token.removesuffix(WORD_END)) for i, token in self.tokens.items()}
        self.added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.tokens |= {i: token for token, i in self.added.items()}
        self.find_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.ascii_runs = re.compile(ASCII_RUNS).findall
        self.known: dict[str, bytes] = {}
        self.known_runs: dict[str, bytes] = {}

    def __reduce__(self):
        return WordEncoder, (self.file,)

    def merge_short(self, ids: list[int]) -> list[int]:
        """Applies the merge of lowest rank, the leftmost of equal ones, until none is left."""
        find, none = self.merges.get, 1 << 62
        merges = [find(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        while merges and (best := min(merges)) < none:
            at = merges.index(best)
            ids[at] = new = best & 0xFFFFFFFF
            del ids[at + 1], merges[at]
            if at:
                merges[at - 1] = find(ids[at - 1] << 32 | new, none)
            if at < len(merges):
                merges[at] = find(new << 32 | ids[at + 1], none)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same for many ids: waiting merges are kept in a heap, neighbours in a linked list."""
        find, n = self.merges.get, len(ids)
        ids, after, before = ids + [-1], list(range(1, n + 1)), list(range(-1, n))
        waiting = []

        def wait(at):
            merge = find(ids[at] << 32 | ids[after[at]]) if after[at] < n else None
            if merge is not None:
                heapq.heappush(waiting, (merge >> 32, at, merge, after[at]))

        for at in range(n):
            wait(at)
        while waiting:
            _, at, merge, other = heapq.heappop(waiting)
            if ids[at] < 0 or after[at] != other or find(ids[at] << 32 | ids[other]) != merge:
                continue
            ids[at], ids[other], after[at] = merge & 0xFFFFFFFF, -1, after[other]
            before[after[at]] = at
            wait(at)
            if before[at] >= 0:
                wait(before[at])
        return [i for i in ids if i >= 0]

    def encode_letters(self, letters: list[int]) -> list[int]:
        """Tokens of one run, given as the ids of its single letters."""
        if len(letters) <= PIECE:
            return self.merge_short(letters[:])
        # Cutting at a power of two keeps runs of one repeated letter aligned.
        cut = 1 << (len(letters) - 1).bit_length() - 1
        return self.join(letters, cut, self.encode_letters(letters[:cut]), self.encode_letters(letters[cut:]))

    def join(self, letters: list[int], cut: int, left: list[int], right: list[int]) -> list[int]:
        """Encodes a growing window around ``cut`` until it begins and ends as the two halves do there."""
        size = 1
        while True:
            old_left, old_right = left[-size:], right[:size]
            start = cut - sum(map(self.width.__getitem__, old_left))
            end = cut + sum(map(self.width.__getitem__, old_right))
            merge = self.merge_short if end - start <= 2 * PIECE else self.merge_long
            window = merge(letters[start:end])
            if ((size >= len(left) or window[0] == old_left[0])
                    and (size >= len(right) or window[-1] == old_right[-1])):
                return left[:-size] + window + right[size:]
            size *= 2

    def runs(self, word: str) -> list[str]:
        """The runs of letters, digits and signs in text without white space, as letters of the vocabulary."""
        if word.isascii() and word.isprintable():  # all versions of Unicode agree on these, and each stands for itself
            return self.ascii_runs(word.lower())
        return [run for run, _ in self.split(self.normalize(word))]

    def _encode_word(self, word: str) -> bytes:
        """Tokens of text without white space."""
        found, known = [], self.known_runs
        for run in self.runs(word):
            ids = known.get(run)
            if ids is None:
                letters = [*map(self.vocab.__getitem__, run[:-1]), self.vocab[run[-1] + WORD_END]]
                ids = array("i", self.encode_letters(letters)).tobytes()
                if len(known) >= MEMO_WORDS:
                    known.clear()
                known[run] = ids
            found.append(ids)
        return b"".join(found)

    def _encode_section(self, text: str) -> bytes:
        known, found = self.known, []
        for word in SPACES.split(text) if FALSE_SPACES.search(text) else text.split():
            ids = known.get(word)
            if ids is None:
                if len(known) >= MEMO_WORDS:
                    known.clear()
                known[word] = ids = self._encode_word(word)
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; added tokens that stand in it keep their own ids."""
        sections = self.find_added.split(text) if "<" in text else [text]
        return np.frombuffer(b"".join(
            array("i", [self.added[s]]).tobytes() if i % 2 else self._encode_section(s)
            for i, s in enumerate(sections)), np.int32)


def load_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_words(docs: DataFrame, text: str = "text", path: str | None = None, ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids``, which replaces one of that name.

    A null or empty text has no ids. The tokenizer file is read once on the
    driver and sent to the executors; its size is that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(load_tokenizer(path)))

    def make():
        encode = shared.value.encode
        return lambda texts: [list_column([encode(t) for t in as_strings(texts)])]

    return add_columns(docs, text, f"`{ids}` array<int>", make)


def decode_words(docs: DataFrame, ids: str = "token_ids", path: str | None = None,
                 decoded: str = "decoded") -> DataFrame:
    """``docs`` with the tokens of column ``ids`` joined by one space; null ids give an empty text.

    The vocabulary has no decoder that would restore the spaces of the text.
    """
    tokens = WordEncoder(load_tokenizer(path)).tokens
    shared = docs.sparkSession.sparkContext.broadcast([tokens.get(i, "") for i in range(max(tokens) + 1)])
    keep = [i for i, c in enumerate(docs.columns) if c.lower() != decoded.lower()]
    at, schema = docs.columns.index(ids), docs.drop(decoded).schema.add(decoded, "string")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = part.column(at)
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()]).astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, table.take(rows.flatten())), " ")
                yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + [texts], names)

    return docs.mapInArrow(run, schema)


def word_round_trip_digests(spark, root: str) -> DataFrame:
    """Encodes every document and decodes its ids, reporting digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by a space)
    and decoded_sha256 (of the decoded text).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode_words(encode_words(docs).select("doc_id", "token_ids")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
