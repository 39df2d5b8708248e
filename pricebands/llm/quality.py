"""Quality rules for documents: plain counts and bands of compression ratios.

Repetitive text compresses far better than prose, random characters hardly at
all. What is normal depends on the length, so each length has its own band. The
ratio of the whole text sees repeats far apart; the ratios of fixed chunks see
a repetitive or random part inside a sound text. Characters take one byte each
before they are compressed, so a script that UTF-8 writes with two or three bytes
a letter is held to the same bands as Latin.
"""

from __future__ import annotations

import string

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from pricebands.llm.batches import add_columns, as_bytes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
NOT_WORD_CHARS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))  # white space, and UTF-8 continuation bytes
# From so many bytes on, the lowest and highest ratio of size to compressed size that prose has.
# Words of eight random letters and digits stay below the lowest ratio from 400 bytes on.
BANDS = [(0, 0.0, 3.0), (300, 1.15, 2.6), (400, 1.24, 2.6), (500, 1.3, 2.6), (700, 1.37, 2.6), (1_000, 1.45, 2.8),
         (3_000, 1.5, 3.1), (10_000, 1.5, 3.6), (100_000, 1.5, 4.5)]
CHUNK_BYTES = 2_000
# Bytes that stand for characters beyond ASCII, unless the text has their own character; letters first.
STAND_INS = (string.ascii_letters.encode() + bytes(range(0x80, 0x100)) + bytes(range(0x80))).decode("latin-1")
# A text is rejected if more than this share of it lies in chunks outside their band.
MAX_BAD_CHUNKS = 0.25
LEVEL = 3


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    number = {w: i for i, w in enumerate(words)}
    ids = np.array([number[w] for w in words])
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    twice, covered = count[window] > 1, np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= twice
    return int(covered.sum())


def one_byte_each(text: bytes) -> bytes:
    """A UTF-8 text with one byte per character, whatever its script.

    A text of more than 256 different characters, such as Chinese prose, stays as it is.
    """
    if text.isascii():
        return text
    characters = text.decode("utf-8", "replace")
    used = set(characters)
    if len(used) > 256:
        return text
    free = (c for c in dict.fromkeys(STAND_INS) if c > "\x7f" or c not in used)
    return characters.translate({ord(c): next(free) for c in sorted(used) if c > "\x7f"}).encode("latin-1")


def in_band(size: int, ratio: float) -> bool:
    """True if a text of ``size`` bytes that shrinks by ``ratio`` compresses like prose."""
    _, low, high = next(b for b in reversed(BANDS) if size >= b[0])
    return low <= ratio <= high


def measure(text: bytes, compress) -> tuple:
    """Counts, verdicts and ratio of one text, in the order of ``add_quality``'s columns."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    plain = one_byte_each(text)
    size = len(plain)
    ratio = size / len(compress(plain)) if plain else 0.0
    # The last chunk ends with the text and counts for what the one before it leaves over.
    ends = [min(i + CHUNK_BYTES, size) for i in range(0, size, CHUNK_BYTES)] if size >= CHUNK_BYTES else []
    bad = [e for e in ends if not in_band(CHUNK_BYTES, CHUNK_BYTES / len(compress(plain[e - CHUNK_BYTES:e])))]
    bad_bytes = sum((e - 1) % CHUNK_BYTES + 1 for e in bad)
    sound = in_band(size, ratio) and bad_bytes <= MAX_BAD_CHUNKS * size
    return (len(words), len(text.translate(None, NOT_WORD_CHARS)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed, sound and not failed, ratio, len(bad))


def add_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with quality counts of each whole text and the verdict ``kept``.

    Words are runs without ASCII white space. A null text counts as empty and
    fails, as does any text of fewer than 50 words.
    """
    def make():
        compress = zstandard.ZstdCompressor(LEVEL, write_content_size=False).compress
        return lambda texts: list(zip(*(measure(t, compress) for t in as_bytes(texts))))
    return add_columns(
        docs, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, compression_ratio double, n_bad_chunks long", make)


def document_quality(spark, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return add_quality(docs).drop("text")
