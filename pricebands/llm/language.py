"""Language identification by compression.

Text compresses best when the compressor already knows its language. Each
language has a raw-content dictionary of sample text; the words of a document
are cut into chunks, each chunk is compressed with every dictionary, and the
language with the smallest total wins. The margin to the second language tells
how sure the answer is.
"""

from __future__ import annotations

import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.batches import add_columns, as_strings, set_aside

UNKNOWN = "und"
# Labelled documents per language that a dictionary is made of, on average, and text from each.
SAMPLE_DOCUMENTS = 60
SAMPLE_CHARS = 800
# Chunks are short so that a text's own repeats don't outweigh the dictionary.
CHUNK_CHARS = 1_000
# Narrow cases, mostly very short texts, get a second, more thorough try.
LEVELS = 6, 12
# Answers are rejected if the best language saves less than this share of the second one's bytes.
MIN_MARGIN = 0.002
NO_LETTERS = re.compile(r"[\W\d_]+")


def plain(text: str) -> str:
    """The words of a text in lower case, without digits and punctuation."""
    return NO_LETTERS.sub(" ", text.lower()).strip()


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """Sample text by language, from rows with a text and a language.

    About ``documents`` different texts of each language are drawn by the hash of
    their content, or all if it has fewer, and ``SAMPLE_CHARS`` characters from the
    middle of each are kept, so the driver gets at most some 50 KB per language,
    whatever the input.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).agg(F.approx_count_distinct(F.xxhash64(text))).collect()}
    if not counts:
        return {}
    rate = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, documents / n)))
    middle = F.greatest(F.lit(1), F.length(text) / 2 - SAMPLE_CHARS / 2).cast("int")
    drawn = F.pmod(F.xxhash64(text), F.lit(1_000_003)) < rate[F.col(lang)] * 1_000_003
    sample = rows.where(drawn).select(lang, F.substring(F.col(text), middle, F.lit(SAMPLE_CHARS)))
    parts: dict[str, list[str]] = {name: [] for name in counts}
    for name, part in sorted(map(tuple, sample.distinct().collect())):
        parts[name].append(part)
    return {name: plain(" ".join(p)).encode() for name, p in parts.items() if p}


class Classifier:
    """Compresses with one dictionary per language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = sorted(dictionaries)
        self.by_level = [[self._compressor(dictionaries[n], level) for n in self.names] for level in LEVELS]

    @staticmethod
    def _compressor(sample: bytes, level: int):
        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level, dict_data=known, write_content_size=False,
                                        write_dict_id=False).compress

    def __call__(self, text: str, min_margin: float = MIN_MARGIN) -> tuple[str, float]:
        """Language and margin of a text; without a letter or a dictionary, ``und`` and 0."""
        words = plain(text)
        if not self.names or not any(map(str.isalpha, words)):
            return UNKNOWN, 0.0
        chunks = [words[i:i + CHUNK_CHARS].encode() for i in range(0, len(words), CHUNK_CHARS)]
        for compressors in self.by_level:
            sizes = np.array([sum(len(squeeze(c)) for c in chunks) for squeeze in compressors], float)
            best = int(sizes.argmin())
            margin = float(1 - sizes[best] / np.delete(sizes, best).min()) if len(sizes) > 1 else 1.0
            if margin >= min_margin:
                break
        return self.names[best], margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
             min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the margin, 0 to 1) and ``rejected``.

    A null text or one without a letter is ``und``. An answer is rejected if it
    is ``und`` or its margin is below ``min_margin``; ties go to the first
    language by name with margin 0.
    """
    def make():
        classify = Classifier(dictionaries)

        def work(texts):
            names, scores = zip(*(classify(t, min_margin) for t in as_strings(texts)))
            return [names, scores, [n == UNKNOWN or s < min_margin for n, s in zip(names, scores)]]
        return work
    return add_columns(docs, text, "lang_pred string, score double, rejected boolean", make)


def held_out() -> F.Column:
    """True for the quarter of documents that no dictionary may be made of."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents whose language is clear; dictionaries come from the labelled rows among them."""
    rows, names = set_aside(docs)
    found = identify(rows, learn_dictionaries(docs.where(~held_out())), names["text"])
    return found.where("not rejected").select(rows.columns).toDF(*docs.columns)


def predicted_languages(spark, root: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    dictionaries = learn_dictionaries(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
