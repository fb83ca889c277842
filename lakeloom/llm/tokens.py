"""Token counts and token ids of whole texts, by the tokenizer files of public libraries.

The file's suffix names its library: ``tokenizers`` for ``.json``,
``sentencepiece`` for ``.model``.  Ids are those the library gives by default,
without begin, end or other added tokens, truncation or padding; strings of
special tokens inside a text become those tokens where the library does so.

A byte-level BPE file is run by ``tiktoken``, which gives the same ids in a
quarter of the time.  There, a single blank between two other non-blank
characters always starts a new token, so texts over ``LONG_TEXT`` characters
are cut at such blanks and encoded in parts; memory then follows the part,
not the text.  Other files get whole texts, as they may join words.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters from which a text is cut into parts.
LONG_TEXT = 200_000
#: UTF-8 bytes of text encoded between two results; one longer text stands alone.
BATCH_BYTES = 4 << 20
#: Between these two characters the blank starts a token, whatever surrounds them.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
#: How byte-level BPE splits a text before merging bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

Encode = Callable[[str], list[int]]


def parts(text: str) -> Iterator[str]:
    """The text in parts of about ``LONG_TEXT`` characters that encode on their own."""
    start = 0
    while len(text) - start > LONG_TEXT:
        cut = SAFE_CUT.search(text, start + LONG_TEXT)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def byte_values() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, to that byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(content: bytes, suffix: str) -> Encode:
    """A function from a text to its token ids, for the content of a tokenizer file."""
    if suffix == "model":
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_proto=content).encode
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(content.decode())
    whole.no_truncation()
    whole.no_padding()

    def by_library(text: str) -> list[int]:
        return whole.encode(text, add_special_tokens=False).ids

    spec = json.loads(content)
    split = spec["pre_tokenizer"] or {}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = (spec["model"]["type"] == "BPE" and not spec["normalizer"]
             and {k: split.get(k) for k in PLAIN_BYTE_LEVEL} == PLAIN_BYTE_LEVEL
             and all(t["special"] and not re.search(r"\s", t["content"])
                     and not (t["lstrip"] or t["rstrip"] or t["single_word"])
                     for t in spec["added_tokens"]))
    if not plain:
        return by_library

    from tiktoken import Encoding
    byte_of = byte_values()
    fast = Encoding("byte_level", pat_str=BYTE_LEVEL_WORDS, special_tokens=added, mergeable_ranks={
        bytes(map(byte_of.__getitem__, word)): rank
        for word, rank in spec["model"]["vocab"].items() if word not in added})

    def by_parts(text: str) -> list[int]:
        ids: list[int] = []
        for part in parts(text):
            try:
                ids += fast.encode(part, allowed_special="all")
            except ValueError:  # white space of a million characters overflows its pattern's stack
                ids += by_library(part)
        return ids

    return by_parts


def encoded(docs: DataFrame, tokenizer: str, text: str, keep: list[str],
            schema: T.StructType, rows: Callable[[pa.RecordBatch, list[list[int]]], pa.RecordBatch],
            ) -> DataFrame:
    """``rows`` of each batch of the ``keep`` columns and its texts' ids; null texts count as empty.

    The tokenizer file (1 to 2 MB) is read once where the job is started and
    sent to the tasks.
    """
    with open(tokenizer, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    suffix = tokenizer.rpartition(".")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(content.value, suffix)
        for batch in batches:
            sizes = accumulate(x or 0 for x in batch.column("__bytes").to_pylist())
            ends = [0]
            for row, size in enumerate(sizes, 1):
                if size // BATCH_BYTES > len(ends) - 1 or row == batch.num_rows:
                    ends.append(row)
            for start, end in zip(ends, ends[1:]):
                part = batch.slice(start, end - start)
                yield rows(part, [encode(t) for t in part.column("__text").to_pylist()])

    text_of = F.coalesce(F.col(text), F.lit(""))
    return docs.select(*keep, text_of.alias("__text"), F.octet_length(text_of).alias("__bytes")
                       ).mapInArrow(run, schema)


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row; only lengths leave the tasks.

    Null and empty texts have 0 bytes and 0 tokens, repeated rows are counted
    again each, an empty table gives an empty result, other columns are not read.
    """
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType),
                           T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def rows(batch: pa.RecordBatch, ids: list[list[int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column("__bytes").cast(pa.int64()),
             pa.array([len(x) for x in ids], pa.int64())], names=schema.names)

    return encoded(docs, tokenizer, text, [doc_id], schema, rows)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids and ``end_id``, cut to fit ``length``.

    A document of at most ``length`` ids is one piece.  Longer ones are cut
    from the end, so only their first piece (number 0) can be shorter.
    ``start`` counts the document's ids before the piece; ``ids`` holds 4
    little-endian bytes per id.  Null and empty texts consist of ``end_id``;
    repeated rows give their pieces again.
    """
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType),
                           T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def rows(batch: pa.RecordBatch, ids: list[list[int]]) -> pa.RecordBatch:
        of, piece, start, size, content = [], [], [], [], []
        for row, found in enumerate(ids):
            found.append(end_id)
            data = array("I", found).tobytes()
            cuts = [0, *range(len(found) % length or length, len(found) + 1, length)]
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                of.append(row)
                piece.append(number)
                start.append(a)
                size.append(b - a)
                content.append(data[4 * a:4 * b])
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()),
             pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(content, pa.binary())],
            names=schema.names)

    return encoded(docs, tokenizer, text, [doc_id], schema, rows)
