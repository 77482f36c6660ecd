"""Encoding equals the tokenizers library; decoding gives the text back."""

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from pulseboard.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.read_vocabulary())


def unpacked(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def test_equals_the_library(library, encoder):
    rng = random.Random(5)
    pieces = ["the", " ", "  ", "\n", "'s", "don't", "42", "é", "!?", "\n\n  ", "'", "re", " x", "　", " ", "\x1c", "\x85",
              "日本語", "🙂", "<|endoftext|>", "<|endof", "²", "Straße", "\t", "\r\n", "née"]
    for _ in range(600):
        text = "".join(rng.choices(pieces, k=rng.choice([0, 1, 3, 60])))
        want = library.encode(text, add_special_tokens=False).ids
        assert unpacked(*encoder.encode([text])) == want
        assert encoder.decode(*encoder.encode([text])) == text == library.decode(want, skip_special_tokens=False)


def test_every_character_of_the_basic_plane(library, encoder):
    for start in range(0, 0x10000, 64):
        text = "".join(f"a{chr(c)} {chr(c)}{chr(c)}b" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        assert unpacked(*encoder.encode([text])) == library.encode(text, add_special_tokens=False).ids, hex(start)


def test_long_words_equal_short_ones(encoder):
    rng = random.Random(1)
    for size in (1, 2, 50, 128):
        word = "".join(rng.choices("aeinrst", k=size)).encode()
        assert unpacked(*encoder.vocabulary.join([word])) == encoder.vocabulary.join_long([encoder.vocabulary.byte_ids[b] for b in word])


def test_very_long_texts(library, encoder):
    for text in ("ab" * 300_000, " " * 300_000 + "x", "the end. " * 60_000):
        assert unpacked(*encoder.encode([text])) == library.encode(text, add_special_tokens=False).ids


def test_ordinary_text_where_special_tokens_are_off(library):
    library.encode_special_tokens = True
    try:
        want = library.encode("a<|endoftext|>b", add_special_tokens=False).ids
    finally:
        library.encode_special_tokens = False
    assert unpacked(bpe.Encoder(bpe.read_vocabulary(), special=False).encode(["a<|endoftext|>b"])[0]) == want


def test_odd_rows(spark):
    rows = [(1, None, 0), (1, "", 0), (None, "a b", 0), (1, "a b", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    vocabulary = bpe.read_vocabulary()
    got = bpe.decode_tokens(bpe.encode_texts(df, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id or 0, len(r.ids), r.text) for r in got) == [(0, 8, "a b"), (1, 0, ""), (1, 0, ""), (1, 8, "a b")]
    assert bpe.encode_texts(df.limit(0), vocabulary).count() == 0
    broken = spark.createDataFrame([(1, struct.pack("<I", 0x63)), (2, None)], "doc_id long, ids binary")
    assert [r.text for r in bpe.decode_tokens(broken, vocabulary).orderBy("doc_id").collect()][1] == ""
