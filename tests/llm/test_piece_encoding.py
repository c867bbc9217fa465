"""Pieces of texts against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from commentlens.llm import piece_encoding

PARTS = ["a", "the ", "▁", " ", "  ", "\n", "\t", "é", "é", "😀", "ｆ", "\x00", "<unk>", "<s>", "中", "문", "ing",
         "\xa0", " of", "1234", "    ", "Word."]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_and_texts_equal_the_library(spark, model):
    r = random.Random(1)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randint(0, 30))) for _ in range(1500)]
    texts += [None, "", " ", "x" * 5000, " " * 3000, "ab" * 4000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    encoded = piece_encoding.encode_texts(docs, model, with_decoded=True).withColumnRenamed("decoded", "at_once")
    got = piece_encoding.decode_ids(encoded, model).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = library.encode([t or "" for t in texts])
    assert [row.ids for row in got] == want
    assert [row.decoded for row in got] == [row.at_once for row in got] == [library.decode(ids) for ids in want]


def test_ids_of_broken_characters_and_null_lists_decode(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    lists = [[3 + 0xE4, 3 + 0xB8], [1, 300, 0, 2], [], None]
    got = piece_encoding.decode_ids(spark.createDataFrame([(x,) for x in lists], "ids array<int>").coalesce(1), model)
    assert [row.decoded for row in got.collect()] == [library.decode(x or []) for x in lists]


def test_no_texts(spark, model):
    assert piece_encoding.encode_texts(spark.createDataFrame([], "text string"), model).collect() == []
