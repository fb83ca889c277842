"""Packs pieces of token sequences into as few sequences of fixed length as it can.

Each task packs its own share online with a fixed number of open sequences.
A piece goes where it leaves the least room.  One integer has a bit for every
amount of free space that some open sequence has, so that place is the lowest
bit at or above the piece's length.  When no more may be open, the fullest
sequence closes.  Shares come from a hash of the row, so no source or document
can fill one task, and a share arrives in blocks that are packed longest first,
which leaves the short pieces to fill gaps.  Memory is bounded by the block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Sequences a task keeps open, and rows in a block.
OPEN_SEQUENCES = 4096


class BestFit:
    """Open sequences by free space; ``place`` gives a piece's sequence and offset."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.by_space: defaultdict[int, list[int]] = defaultdict(list)
        self.spaces = 0  # bit s: some open sequence has s free tokens
        self.open = self.begun = 0

    def _take(self, spaces: int) -> tuple[int, int]:
        """Removes the sequence with the least space among ``spaces`` from the open ones."""
        space = (spaces & -spaces).bit_length() - 1
        same = self.by_space[space]
        sequence = same.pop()
        if not same:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence, space

    def place(self, length: int) -> tuple[int, int]:
        if fitting := self.spaces >> length << length:
            sequence, space = self._take(fitting)
        else:
            if self.open == self.most_open:
                self._take(self.spaces)
            sequence, space = self.begun, self.capacity
            self.begun += 1
        if left := space - length:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int, length: str = "length",
         most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the piece's place, to every row.

    Sequences hold ``capacity`` tokens and are filled from 0 without gaps.
    ``length`` must be from 1 to ``capacity``; anything else fails the job.
    Equal rows are packed once each; existing columns of the two names are
    replaced.  The same table is packed the same way again under the same
    settings, also by a task that is run again.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestFit(capacity, most_open)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, most_open):
                block = batch.slice(start, most_open)
                sizes = block.column(length).to_pylist()
                if not all(x and 0 < x <= capacity for x in sizes):
                    raise ValueError(f"{length} must be from 1 to {capacity}")
                places: list = [None] * len(sizes)
                for row in sorted(range(len(sizes)), key=lambda r: -sizes[r]):
                    places[row] = best.place(sizes[row])
                yield pa.RecordBatch.from_arrays(
                    [*block.columns, pa.array([first + s for s, _ in places], pa.int64()),
                     pa.array([o for _, o in places], pa.int64())], names=schema.names)

    row = F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns])
    return (pieces.withColumn("__row", row).repartition("__row")
            .sortWithinPartitions("__row", length).drop("__row").mapInArrow(run, schema))
