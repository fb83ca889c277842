"""Counts over whole texts that quality decisions rest on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.llm.words import Words, batches_of, mix, sums_between, windows

SYMBOLS = b"#*$%&|<>"
#: Words in a window that counts as repeated when the text has it again.
REPEAT_WINDOW = 8
COUNTS = ["n_bytes", "n_chars", "n_words", "word_chars", "n_symbols", "n_marks", "n_upper", "n_digits",
          "n_lines", "n_dup_lines", "n_distinct_words", "n_doubled_words", "n_repeat_words"]


def is_in(content: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[content]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key, whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    again, before = np.empty(len(keys), bool), np.empty(len(keys), bool)
    again[order], before[order] = same[:-1] | same[1:], same[:-1]
    return again, before


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text of a non-null string column."""
    w = Words.of(texts)
    n, total = len(texts), len(w.content)
    breaks = np.union1d(w.texts, np.flatnonzero(w.content == 10) + 1)
    line_end = np.append(breaks[1:] - (w.content[breaks[1:] - 1] == 10), total)[:len(breaks)]
    worded = np.searchsorted(w.start, line_end) > np.searchsorted(w.start, breaks)
    lines = breaks[worded]
    words, line = w.hashes((w.start, w.end), (lines, line_end[worded]))
    of_line = np.searchsorted(w.texts, lines, "right")
    of_word = np.repeat(np.arange(n), np.diff(w.first))
    own = mix(np.arange(1, n + 2).astype(np.uint64))
    inside = np.flatnonzero(of_word[REPEAT_WINDOW - 1:] == of_word[:max(0, len(words) - REPEAT_WINDOW + 1)])
    again, _ = repeated(windows(words, REPEAT_WINDOW)[inside] + own[of_word[inside]])
    cover = np.zeros(len(words) + 1, np.int64)
    cover[inside[again]] += 1
    cover[inside[again] + REPEAT_WINDOW] -= 1
    doubled = np.zeros(len(words), bool)
    doubled[1:] = (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])
    character = (w.content & 0xC0) != 0x80
    black = ~is_in(w.content, b" \t\n\v\f\r")

    def of_text(marked: np.ndarray) -> np.ndarray:
        return sums_between(marked, w.texts)

    def of_lines(marked: np.ndarray) -> np.ndarray:
        return np.bincount(of_line[marked] - 1, minlength=n)

    return dict(zip(COUNTS, [
        np.diff(w.texts), of_text(character), np.diff(w.first), of_text(character & black),
        of_text(is_in(w.content, SYMBOLS)), of_text(is_in(w.content, b"!?:;=_~^@\\/+{}[]")),
        of_text(is_in(w.content, bytes(range(65, 91)))), of_text(is_in(w.content, b"0123456789")),
        of_lines(np.ones(len(lines), bool)), of_lines(repeated(line + own[of_line])[1]),
        w.per_text(~repeated(words + own[of_word])[1]), w.per_text(doubled),
        w.per_text(np.cumsum(cover[:-1]) > 0)]))


def counted(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
            keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``keep`` and the ``COUNTS`` for every row; null and empty texts count 0 throughout."""
    schema = T.StructType([*(docs.schema[c] for c in (doc_id, *keep)), *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, texts in (x for batch in batches for x in batches_of(batch)):
            counts = text_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [*others, *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], names=schema.names)

    return docs.select(doc_id, *keep, F.coalesce(F.col(text), F.lit("")).alias("__text")).mapInArrow(run, schema)
