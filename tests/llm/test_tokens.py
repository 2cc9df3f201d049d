"""Token ids against the tokenizers library, and back to the texts."""

from __future__ import annotations

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from candela.llm.tokens import Encoder, decode, decode_texts, encode_texts, read_vocabulary, token_texts


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary())


def ids(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def odd_texts():
    pick = random.Random(11)
    parts = ["'s", "'ll", "''", "don't", " ", "  ", "\n", "\t", " ", "　", "été", "漢字かな", "١٢٣", "12", "½", "😀👩‍👩‍👧", "abc", "XYZ", "hello", " the", "ing",
             "aaaa", "====", "<|endoftext|>", "<|endoftext", "\x1c", "\x85", "՘", "꟎", "é", "-", ".", "_", "ß", "\U0001f1e6"]
    yield from ["", " ", "  x", "x  ", "\n\n", "'still here", "I've 'd' we'll", "a" * 5000, "ab" * 3000, " " * 9001, "=" * 777]
    for _ in range(1500):
        yield "".join(pick.choice(parts) for _ in range(pick.randint(1, 30)))
    for _ in range(1500):
        yield "".join(pick.choice("etaoinshr ETA'.,\n") for _ in range(pick.randint(1, 120)))
    yield "".join(pick.choice("acgt") for _ in range(20_000))


def test_ids_equal_the_library_and_decode_back(library, encoder):
    texts = list(odd_texts())
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        assert ids(packed) == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert decode(packed, encoder.vocabulary.words) == text


def test_long_texts_are_cut_only_between_words(library, encoder, monkeypatch):
    monkeypatch.setattr("candela.llm.tokens.PIECE_CHARS", 7)
    texts = list(odd_texts())
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        assert ids(packed) == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_a_million_of_one_character(library, encoder):
    for char in " \n\ta":
        text = f"x{char * 1_000_000}y"
        assert ids(encoder.encode([text])[0]) == library.encode(text, add_special_tokens=False).ids


def test_part_of_a_character_decodes_as_in_the_library(library):
    words = token_texts(read_vocabulary())
    for text in ("漢字", "😀"):
        tokens = library.encode(text).ids
        for cut in range(len(tokens)):
            assert decode(struct.pack(f"<{cut}I", *tokens[:cut]), words) == library.decode(tokens[:cut], skip_special_tokens=False)


def test_nulls_other_columns_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, None, "old"), (2, "two words", None), (2, "two words", None)], "doc_id long, text string, ids string")
    found = decode_texts(encode_texts(table, read_vocabulary()), read_vocabulary()).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.decoded) for r in found] == [(1, None, ""), (2, "two words", "two words"), (2, "two words", "two words")]
    assert found[0].ids == b"" and len(found[1].ids) == 8
    assert encode_texts(table.limit(0), read_vocabulary()).count() == 0
