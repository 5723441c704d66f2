"""Encoding every character, and very long words, as the tokenizers library does; an empty benchmark."""

import os
import time

import pytest
from tokenizers import Tokenizer

from miseplace.llm import bpe, decontamination


@pytest.fixture(scope="module")
def both():
    path = bpe.tokenizer_file(os.environ["TOKENIZER_DIR"])
    return bpe.WordBpe(path), Tokenizer.from_file(path)


def test_every_character(both):
    model, library = both
    points = [chr(i) for i in range(0x20000) if not 0xD800 <= i < 0xE000]
    for start in range(0, len(points), 512):
        text = " ".join(f"a{x}b{x}" for x in points[start : start + 512])
        assert model.encode(text) == library.encode(text, add_special_tokens=False).ids, hex(ord(points[start]))


def test_one_very_long_word(both):
    model, library = both
    word, start = "abcdefghij" * 20_000, time.time()
    assert model.encode(word) == library.encode(word, add_special_tokens=False).ids
    assert time.time() - start < 60


def test_empty_benchmark_finds_nothing(texts, spark):
    docs = texts([(1, "what is the capital of a made-up land"), (2, None)])
    for rows in ([], [(1, None)], [(1, " ")]):
        benchmark = spark.createDataFrame(rows, "item_id long, text string")
        assert decontamination.benchmark_leaks(docs, benchmark).count() == 0
