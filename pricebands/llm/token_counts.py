"""Token counts of document sections, from one encoding of the whole document.

Encoding sections separately gives other tokens than the model will see. Here
the whole text is encoded once, each token's span in the text is known from the
bytes it stands for, and the spans are joined with the sections by their
offsets. A token that crosses a boundary counts for the section that holds its
first byte; a character shared by several tokens is split among them likewise.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.batches import add_columns, as_bytes
from pricebands.llm.bpe import Encoder, list_column, load_ranks


def line_starts(text: bytes) -> np.ndarray:
    """Offsets at which the lines of a text begin; an empty text has one empty line."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.append(0, breaks[breaks < len(text)])


def tokens_by_section(token_bytes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many tokens begin in each section; ``token_bytes`` are the tokens' lengths in order."""
    begins = np.cumsum(token_bytes) - token_bytes
    return np.diff(np.append(np.searchsorted(begins, starts), len(begins))).astype(np.int32)


def add_line_tokens(docs: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``line_tokens``: the tokens of each line of the whole text, in order.

    The counts add up to the tokens of the document. A null or empty text has
    one line without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(load_ranks(ranks_path)))

    def make():
        encoder = shared.value
        lengths = np.array([len(encoder.vocabulary.bytes_of.get(i, b"")) for i in range(max(encoder.vocabulary.bytes_of) + 1)])

        def work(texts):
            return [list_column([tokens_by_section(lengths[encoder.encode(t.decode())], line_starts(t))
                                 for t in as_bytes(texts)])]
        return work
    return add_columns(docs, text, "line_tokens array<int>", make)


def document_tokens(spark, root: str) -> DataFrame:
    """Tokens of every document: in all, of its first line, of its longest line, and by line."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return add_line_tokens(docs).select(
        "doc_id", F.aggregate("line_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_tokens"),
        F.size("line_tokens").cast("long").alias("n_lines"), F.col("line_tokens")[0].cast("long").alias("first_line_tokens"),
        F.array_max("line_tokens").cast("long").alias("longest_line_tokens"), "line_tokens")
