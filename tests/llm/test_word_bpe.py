import hashlib
import random

import pytest
from tokenizers import Tokenizer

from pricebands.llm.word_bpe import WordEncoder, decode_words, encode_words, load_tokenizer
from tests.llm.tables import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(load_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(load_tokenizer())


def ids(library, text):
    return library.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_library(encoder, library):
    r = random.Random(1)
    signs = [*" \n\tab'sstT\xe9日9.! \x1c\xa0\U0001F642Σςİ́", "<|endoftext|>", "<|startoftext|>"]
    texts = ["".join(r.choice(signs) for _ in range(r.randrange(60))) for _ in range(5_000)]
    for text in texts + [t or "" for t in ODD_TEXTS]:
        assert encoder.encode(text).tolist() == ids(library, text)


def test_every_character_equals_the_library(encoder, library):
    # 97 divides no power of two, so all planes are visited without trying each of a million characters.
    for c in [*range(0x3000), *range(0x3000, 0xD800, 7), *range(0xE000, 0x110000, 97)]:
        text = f"x{chr(c)}Y"
        assert encoder.encode(text).tolist() == ids(library, text), hex(c)


@pytest.mark.parametrize("letters", ["a", "ab", "aab", "theanio", "!?", "日本"])
def test_long_runs_are_joined_exactly(encoder, library, letters):
    r = random.Random(2)
    for n in [33, 64, 65, 200, 1_000, 20_001]:
        text = "".join(r.choice(letters) for _ in range(n))
        assert encoder.encode(text).tolist() == ids(library, text)


def test_documents_equal_the_library(spark, library):
    texts = [*ODD_TEXTS, "same <|endoftext|>", "same <|endoftext|>"]
    rows = decode_words(encode_words(documents(spark, texts).withColumnRenamed("source", "TOKEN_IDS"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = ids(library, row.text or "")
        assert row.token_ids == want
        assert (hashlib.sha256(row.decoded.encode()).digest()
                == hashlib.sha256(library.decode(want, skip_special_tokens=False).encode()).digest())
    assert encode_words(documents(spark, texts).limit(0)).count() == 0
