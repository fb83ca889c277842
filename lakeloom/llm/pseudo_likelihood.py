"""Scores documents by how well each word follows from the words around it.

Every word is hidden in turn and predicted from two words on either side.  Its
probability is its share of all words times a factor that a small network
learns from vectors of the neighbours and of the word itself.  The logarithms
add up to a document's score.

1. All words are counted, in a table that grows with the documents.  The
   ``OWN`` most frequent words have vectors of their own; the others share
   ``SHARED`` vectors by hash, but each keeps its count.
2. The network is trained where the texts are, to tell each word from words
   drawn by their share of all texts (noise-contrastive estimation).  A task
   starts from the current weights; each vector is then averaged over the tasks
   by how often they used it.  Each round takes other texts, so that every word
   is learnt from once.
3. Scoring is one more pass.  Counts of the most frequent words go to all
   tasks, those of others are joined, so no key of the join is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.llm.words import Words, batches_of
from lakeloom.session import written

#: Words with vectors of their own, vectors that the others share, and values in a vector.
OWN, SHARED, WIDTH = 1 << 15, 1 << 13, 16
NEIGHBOURS = (-2, -1, 1, 2)
ROUNDS = 2
#: Words learnt from in one step, words drawn to tell them from, words scored at once, and the learning rate.
STEP, DRAWN, BLOCK, RATE = 512, 64, 16_384, 0.1
#: About how many words are drawn from all texts.
SAMPLE = 1 << 18
#: The vector beyond a text's ends.
OUTSIDE = OWN + SHARED
#: Where the vectors of predicted words and the network's layer begin among the weights, and where they end.
TARGETS, LAYER = OUTSIDE + 1, 2 * OUTSIDE + 1
ROWS = LAYER + len(NEIGHBOURS) * WIDTH
VALUES = [f"v{i}" for i in range(WIDTH)]


@dataclass
class Vocabulary:
    """Hashes of the most frequent words in order, their counts, the count of all words, and vectors of drawn words."""

    hashes: np.ndarray
    counts: np.ndarray
    total: int
    drawn: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's vector, and its count or 0 if it isn't among the most frequent."""
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        known = self.hashes[at] == words
        return np.where(known, at, OWN + words % SHARED), np.where(known, self.counts[at], 0)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, lower=True)
    return words.hashes((words.start, words.end))[0].view(np.int64), words.first


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` of every word of all ``id, text`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, column in (x for batch in batches for x in batches_of(batch)):
            words, counts = np.unique(hashed_words(column)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])

    return written(texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.orderBy(F.desc("n"), "word").limit(OWN).toPandas().sort_values("word")
    words = Vocabulary(top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64), total, np.zeros(0, np.int64))
    # Rounding by the hash draws each word as often as its share says, on average.
    luck = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("n") * min(1.0, SAMPLE / max(total, 1)) + luck)
    drawn = counts.select("word", times.alias("times")).where("times > 0").toPandas()
    if total:
        words.drawn = np.repeat(words.find(drawn["word"].to_numpy(np.int64))[0], drawn["times"].to_numpy(np.int64))
    return words


class Network:
    """How much likelier words are between their neighbours than anywhere; all weights are rows of one matrix."""

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.25, (ROWS, WIDTH))
            weights[TARGETS:LAYER] = 0
        self.weights = weights.astype(np.float32)
        self.steps = np.full(self.weights.shape, 1, np.float32)
        self.used = np.zeros(ROWS, np.int64)

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours' vectors side by side, and the hidden values."""
        near = self.weights.take(around, 0).reshape(len(around), -1)
        return near, np.tanh(near @ self.weights[LAYER:])

    def gain(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The logarithm of each target's factor."""
        return np.einsum("ij,ij->i", self.hidden(around)[1], self.weights.take(TARGETS + target, 0))

    def learn(self, around: np.ndarray, target: np.ndarray, drawn: np.ndarray) -> None:
        """One step towards telling the targets from drawn words, smaller where steps were large (Adagrad)."""
        near, hidden = self.hidden(around)
        right, wrong = self.weights.take(TARGETS + target, 0), self.weights.take(TARGETS + drawn, 0)
        odds = np.float32(np.log(len(drawn)))
        missed = -1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, right) - odds))[:, None]
        taken = 1 / (1 + np.exp(odds - hidden @ wrong.T))
        back = (missed * right + taken @ wrong) * (1 - hidden ** 2)
        self.move(np.concatenate([TARGETS + target, TARGETS + drawn, around.ravel(), np.arange(LAYER, ROWS)]),
                  np.concatenate([missed * hidden, taken.T @ hidden, (back @ self.weights[LAYER:].T).reshape(-1, WIDTH),
                                  near.T @ back]))

    def move(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        # Sorting each row's number and place as one value is several times faster than argsort.
        rows, order = np.divmod(np.sort(rows * len(rows) + np.arange(len(rows))), len(rows))
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        gradient, at = np.add.reduceat(gradient.take(order, 0), first, axis=0), rows[first]
        self.used[at] += np.diff(np.append(first, len(rows)))
        steps = self.steps.take(at, 0) + gradient ** 2
        self.steps[at] = steps
        self.weights[at] = self.weights.take(at, 0) - RATE * gradient / np.sqrt(steps)


class Surroundings:
    """The vectors around each word of some texts; ``OUTSIDE`` beyond its text."""

    def __init__(self, vectors: np.ndarray, first: np.ndarray):
        gap = max(map(abs, NEIGHBOURS))
        self.places = np.arange(len(vectors)) + gap * np.repeat(np.arange(1, len(first)), np.diff(first))
        self.spaced = np.full(len(vectors) + gap * len(first), OUTSIDE)
        self.spaced[self.places] = vectors

    def of(self, words: np.ndarray) -> np.ndarray:
        return self.spaced.take(self.places.take(words)[:, None] + np.array(NEIGHBOURS))


def trained(texts: DataFrame, words: Vocabulary, start: Network) -> Network:
    """The average of what all tasks learn from their share of ``texts``."""
    weights = start.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng = Network(weights), np.random.default_rng(1)
        for _, column in (x for batch in batches for x in batches_of(batch)):
            hashes, first = hashed_words(column)
            vectors = words.find(hashes)[0] if len(hashes) else hashes
            around, order = Surroundings(vectors, first), rng.permutation(len(vectors))
            for at in range(0, len(order), STEP):
                part = order[at:at + STEP]
                own.learn(around.of(part), vectors[part], rng.choice(words.drawn, DRAWN))
        at = np.flatnonzero(own.used)
        values = own.weights[at] * own.used[at, None].astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(own.used[at]),
                                          *(pa.array(v) for v in values.T.copy())], names=["at", "used", *VALUES])

    mean = (texts.mapInArrow(run, ", ".join(["at int, used long", *(f"{v} float" for v in VALUES)])).groupBy("at")
            .agg(*[(F.sum(v) / F.sum("used")).alias(v) for v in VALUES]).toPandas())
    weights = weights.copy()
    weights[mean["at"].to_numpy(np.int64)] = mean[VALUES].to_numpy(np.float32)
    return Network(weights)


def scored(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` for every row, from a model of these documents.

    Texts without words (null, empty, blank) score 0 and have no ``per_word``.
    Repeated rows count and score each; an empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    counts = word_counts(texts)
    words, model = vocabulary(counts), Network()
    for turn in range(ROUNDS if words.total else 0):
        model = trained(texts.where(F.pmod(F.xxhash64("__text"), F.lit(ROUNDS)) == turn), words, model)
    weights = model.weights
    schema = T.StructType([docs.schema[doc_id], T.StructField("n_words", T.LongType()),
                           T.StructField("__known", T.DoubleType()), T.StructField("__rare", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights)
        for (ids,), column in (x for batch in batches for x in batches_of(batch)):
            hashes, first = hashed_words(column)
            vectors, n = words.find(hashes) if len(hashes) else (hashes, hashes)
            logs = np.log(np.maximum(n, 1)) - np.log(max(words.total, 1))
            around = Surroundings(vectors, first)
            for at in range(0, len(vectors), BLOCK):
                part = np.arange(at, min(at + BLOCK, len(vectors)))
                logs[part] += network.gain(around.of(part), vectors[part])
            sums, rare = np.append(0, np.cumsum(logs)), np.flatnonzero(n == 0)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(first)), pa.array(sums[first[1:]] - sums[first[:-1]]), pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(rare, first).astype(np.int32)), pa.array(hashes[rare]))], names=schema.names)

    found = written(texts.mapInArrow(run, schema).withColumn("__row", F.monotonically_increasing_id()), "known-words")
    rare = (found.select("__row", F.explode("__rare").alias("word")).join(counts, "word")
            .groupBy("__row").agg(F.sum(F.log("n")).alias("__more")))
    return (found.join(rare, "__row", "left")
            .select(doc_id, "n_words", (F.col("__known") + F.coalesce("__more", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("per_word", F.try_divide(F.col("log_likelihood"), F.col("n_words"))))
