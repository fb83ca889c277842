"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than blank, tab and line feed to carriage
return.  All of these are single bytes in UTF-8, so words are found in the
bytes of a whole Arrow column without a loop over texts.  Word hashes are
64-bit polynomials over a random value per byte, finished by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D], np.uint8)
#: Bytes of text handled at once; one longer text stands alone.
BATCH_BYTES = 4 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[SPACES] = True
#: A random number per byte value; an odd base and its inverse modulo 2**64.
BYTE_HASH = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others (the splitmix64 step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text of a string column begins in its data, and the last ends."""
    width = np.dtype(np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    return np.frombuffer(texts.buffers()[1], width, len(texts) + 1, texts.offset * width.itemsize).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins in them (and the last ends)."""
    offsets = text_offsets(texts)
    data = texts.buffers()[2]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return content[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """``start`` and ``end`` of every word in ``content``; text ``i`` has words ``first[i]:first[i + 1]``."""

    content: np.ndarray
    texts: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """The words of a non-null string column; ``lower`` turns A-Z into a-z."""
        content, begins = text_bytes(texts)
        if lower:
            content = content + np.uint8(32) * ((content >= 65) & (content <= 90))
        space = np.ones(len(content) + 2, bool)
        space[1:-1] = IS_SPACE[content]
        breaks = np.zeros(len(content) + 1, bool)
        breaks[begins] = True  # words end with their text
        inside = ~space
        start = np.flatnonzero(inside[1:] & (space[:-1] | breaks))
        end = np.flatnonzero(inside[:-1] & (space[1:] | breaks))
        return cls(content, begins, start, end, np.searchsorted(start, begins))

    def hashes(self, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """A 64-bit hash per span of bytes, for each pair of starts and ends."""
        n = len(self.content)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_HASH[self.content] * powers(BASE, n), out=sums[1:])
        back = powers(INVERSE, n + 1)
        return [mix((sums[end] - sums[start]) * back[start]) for start, end in spans]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per word over each text."""
        return sums_between(values, self.first)


def sums_between(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[cuts[1:]] - sums[cuts[:-1]]


def batches_of(batch: pa.RecordBatch) -> Iterator[tuple[list[pa.Array], pa.Array]]:
    """A batch's columns but the last, and its last, texts, in slices of about ``BATCH_BYTES`` of text."""
    *others, texts = batch.columns
    ends = text_offsets(texts)
    cuts = (np.flatnonzero(np.diff((ends - ends[0]) // BATCH_BYTES)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, len(texts)]):
        if b > a:
            yield [c.slice(a, b - a) for c in others], texts.slice(a, b - a)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` neighbouring values, in their order."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = (out + hashes[k:k + n]) * np.uint64(BASE)
        out ^= out >> np.uint64(29)
    return mix(out)
