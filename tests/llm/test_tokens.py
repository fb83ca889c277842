"""Token counts and pieces against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import struct
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeloom.llm import tokens

# Odd texts made up for the test.
TEXTS = [None, "", " ", "one", "two  blanks\n\n and\ttabs ", "it's <|endoftext|> inside",
         "漢字 and émigré 12½", "long " * 50_000, "x" * 250_000, " " * 1_000_001 + "end", "same", "same"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i < 11 else 10, t, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def test_counts_equal_the_library(docs):
    whole = Tokenizer.from_file(file("byte_bpe_50k.json"))
    want = sorted((min(i, 10), len((t or "").encode()),
                   len(whole.encode(t or "", add_special_tokens=False).ids))
                  for i, t in enumerate(TEXTS))
    got = tokens.count_tokens(docs, file("byte_bpe_50k.json"))
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_files_use_their_library(docs, name):
    short = docs.where("length(text) < 100")
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        encode = SentencePieceProcessor(model_file=file(name)).encode
    else:
        whole = Tokenizer.from_file(file(name))
        encode = lambda text: whole.encode(text, add_special_tokens=False).ids
    want = sorted((r.doc_id, len(encode(r.text))) for r in short.collect())
    got = tokens.count_tokens(short, file(name)).drop("n_bytes")
    assert sorted(map(tuple, got.collect())) == want


def test_pieces_join_to_the_whole_document(docs):
    whole = Tokenizer.from_file(file("byte_bpe_50k.json"))
    some = docs.where("doc_id not in (9, 10)")
    rows = tokens.token_pieces(some, file("byte_bpe_50k.json"), 100, 2).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(TEXTS[:9]):
        own = [r for r in rows if r.doc_id == i]
        ids = [x for r in own for x in struct.unpack(f"<{r.length}I", r.ids)]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == list(accumulate([r.length for r in own[:-1]], initial=0))
        assert all(r.length == 100 for r in own[1:]) and 0 < own[0].length <= 100


def test_empty_table(docs):
    assert tokens.count_tokens(docs.where(F.lit(False)), file("byte_bpe_50k.json")).collect() == []
