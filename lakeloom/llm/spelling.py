"""Groups spelling variants: words that differ by one letter, led by the frequent ones.

Words are arranged in a trie by how many letters they have of each letter group,
one group per level.  A word one letter away has the same counts, or one less
somewhere (a letter deleted), or one less and one more (a letter replaced), so a
depth-first search from every word may spend one deficit and one surplus on its
way down.  Searches spend the deficit first: the other direction finds the same
pair.  Words in the leaves reached are compared letter by letter if their first
or their last halves agree, which one of them must.

The trie's upper levels divide the work: each of their nodes is a Spark group
that holds the words below it and those whose search passes through it.  The
levels are as many as it takes until no group has more than ``GROUP_WORDS``
words of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.lettercase import lowered
from lakeloom.llm.words import Words, mix
from lakeloom.session import written

#: Letters of one trie level each, the most frequent alone; all others share the last level.
LETTER_GROUPS = ["e", "n", "t", "i", "a", "r", "s", "h", "o", "dl", "ucm"]
LEVELS = len(LETTER_GROUPS) + 1
#: Letters, as far as words of them fit one byte each.
LETTER = r"[A-Za-zÀ-ÿ]"
GROUP_WORDS = 100_000
#: Steps of a search, or pairs of words, held at once.
BLOCK = 1 << 18
#: A word's form must be this many times as frequent.
LEAD = 10


def runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 7) -> DataFrame:
    """``doc_id, word`` for every unbroken run of at least ``least`` letters, A-Z in lower case."""
    found = F.regexp_extract_all(lowered(F.col(text)), F.lit(f"{LETTER}{{{least},}}"), F.lit(0))
    return docs.select(F.col(doc_id), F.explode(found).alias("word"))


def frequent(words: DataFrame, least: int = 7, times: int = 2) -> DataFrame:
    """``word, n`` for the distinct words of at least ``least`` letters that occur ``times`` times or more."""
    return (words.where(F.char_length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= times))


class Trie:
    """Distinct rows of counts as a trie; a node is known by its number within its level."""

    def __init__(self, counts: np.ndarray):
        self.base = int(counts.max(initial=0)) + 3
        self.keys = []
        node = np.zeros(len(counts), np.int64)
        for level in range(counts.shape[1]):
            keys, node = np.unique(node * self.base + counts[:, level], return_inverse=True)
            self.keys.append(keys)
        self.leaf = node

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Blocks of ``row, leaf, deficit, surplus``: the leaves within the budget of each row of ``counts``."""
        n, none = len(counts), np.zeros(len(counts), np.int8)
        stack = [(0, np.arange(n), np.zeros(n, np.int64), none, none)]
        while stack:
            level, row, node, deficit, surplus = stack.pop()
            if len(row) > BLOCK:
                half = len(row) // 2
                stack += [(level, *(x[part] for x in (row, node, deficit, surplus))) for part in (slice(half, None), slice(half))]
                continue
            if level == len(self.keys):
                yield row, node, deficit, surplus
                continue
            found = []
            for step, may in ((0, np.ones(len(row), bool)), (-1, deficit == 0), (1, (deficit == 1) & (surplus == 0))):
                at = np.flatnonzero(may)
                wanted = counts[row[at], level] + step
                key = node[at] * self.base + wanted
                child = np.minimum(np.searchsorted(self.keys[level], key), len(self.keys[level]) - 1)
                ok = (self.keys[level][child] == key) & (wanted >= 0) & (wanted < self.base)
                at = at[ok]
                found.append((row[at], child[ok], deficit[at] + np.int8(step == -1), surplus[at] + np.int8(step == 1)))
            stack.append((level + 1, *(np.concatenate(x) for x in zip(*found))))


def expanded(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each range's number, repeated, and the values from its ``lo`` to its ``hi``."""
    sizes = hi - lo
    of = np.repeat(np.arange(len(lo)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + lo[of]


def blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Slices whose sizes add up to about ``BLOCK`` each."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK)) + 1
    yield from (slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(sizes)]) if b > a)


def one_apart(w: Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b``, of equal length or ``a`` one longer, differ by exactly one letter."""
    size = w.end - w.start
    out = np.zeros(len(a), bool)
    order = np.argsort(size[b], kind="stable")
    for part in blocks(size[b[order]]):
        x = order[part]
        short, step = size[b[x], None], np.arange(size[b[x]].max())
        inside = step < short
        ahead = [w.content[w.start[of[x], None] + np.where(inside, step, 0)] for of in (a, b)]
        back = [w.content[w.end[of[x], None] - 1 - np.where(inside, step, 0)] for of in (a, b)]
        agree = 0
        for one, other in (ahead, back):
            equal = inside & (one == other)
            agree = agree + np.where(equal.all(1), len(step), np.argmin(equal, axis=1))
        out[x] = (agree >= size[a[x]] - 1) & (agree < 2 * size[a[x]])
    return out


def near_pairs(words: list[str], counts: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``words`` that are one letter apart; the second is among the group's ``own``."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size)
    w = Words(np.frombuffer("".join(words).encode("latin-1"), np.uint8), ends, ends - size, ends, ends)
    stored = np.flatnonzero(own)
    trie = Trie(counts[stored])

    def halves(of: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
        """Hashes of the first and last halves of words, as long as those of words of ``length``."""
        first = length // 2
        return w.hashes((w.start[of], w.start[of] + first), (w.end[of] - (length - first), w.end[of]))

    def key(half: np.ndarray, leaf: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mix(half + mix(leaf.astype(np.uint64)) + length.astype(np.uint64))

    index = []
    for half in halves(stored, size[stored]):
        keys = key(half, trie.leaf, size[stored])
        order = np.argsort(keys)
        index.append((keys[order], stored[order]))
    everyone = np.arange(len(words))
    equal, shorter = halves(everyone, size), halves(everyone, size - 1)
    for row, leaf, deficit, surplus in trie.search(counts):
        deleted = deficit > surplus
        half = [np.where(deleted, s[row], e[row]) for s, e in zip(shorter, equal)]
        for side, (keys, places) in enumerate(index):
            wanted = key(half[side], leaf, size[row] - deleted)
            lo, hi = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            for part in blocks(hi - lo):
                of, at = expanded(lo[part], hi[part])
                a, b = row[part][of], places[at]
                once = (deficit[part][of] == 1) | (a < b)  # words with equal counts find each other
                if side:  # where the first halves agree too, they have found the pair
                    once &= half[0][part][of] != equal[0][b]
                a, b = a[once], b[once]
                ok = one_apart(w, a, b)
                yield a[ok], b[ok]


PAIRS = "word string, near string, near_n long"


def search_group(group: pa.Table) -> pa.Table:
    """Both directions of every near pair of a group's rows ``word, n, counts, own``."""
    words, n = group["word"].combine_chunks(), group["n"].to_numpy()
    counts = group["counts"].combine_chunks().flatten().to_numpy().reshape(len(words), LEVELS).astype(np.int64)
    own = group["own"].to_numpy()
    pairs = list(near_pairs(words.to_pylist(), counts, own)) if own.any() else []
    a, b = (np.concatenate([p[side] for p in pairs] or [np.zeros(0, np.int64)]) for side in (0, 1))
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": words.take(pa.array(one)), "near": words.take(pa.array(other)), "near_n": n[other]})


def visited(levels: int) -> list[list[int]]:
    """Differences in counts, over the upper ``levels``, between a word and the nodes that its search passes."""
    less = [[-(k == i) for k in range(levels)] for i in range(levels)]
    other = [[(k == j) - (k == i) for k in range(levels)] for i in range(levels) for j in range(i + 1, levels)]
    return [[0] * levels, *less, *other]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs among distinct ``words`` (``word, n``) that are one letter apart."""
    size = F.char_length("word")
    of_group = [size - F.char_length(F.translate("word", letters, "")) for letters in LETTER_GROUPS]
    counted = words.select("word", "n", F.array(*of_group).alias("some")).select(
        "word", "n", F.array_append("some", size - F.aggregate("some", F.lit(0), lambda a, b: a + b)).alias("counts"))
    counted = written(counted, "letter_counts")
    upper = lambda levels: F.slice("counts", 1, levels)
    levels = 2
    while levels < LEVELS and (counted.groupBy(upper(levels)).count().agg(F.max("count")).first()[0] or 0) > GROUP_WORDS:
        levels += 1
    steps = F.explode(F.array(*(F.array(*map(F.lit, step)) for step in visited(levels))))
    visits = (counted.withColumn("step", steps)
              .select(F.zip_with(upper(levels), "step", lambda a, b: a + b).alias("node"), "word", "n", "counts",
                      F.forall("step", lambda x: x == 0).alias("own"))
              .where(F.forall("node", lambda x: x >= 0)))
    return visits.groupBy("node").applyInArrow(search_group, PAIRS)


def variants(words: DataFrame) -> DataFrame:
    """Every one of the distinct ``words`` (``word, n``, as ``frequent`` gives them) with the form it varies.

    ``n_near`` counts the words one letter away.  ``form`` is the most frequent
    of them (of equal ones the first in code point order) if it occurs at least
    ``LEAD`` times as often as the word, else null, with its count ``form_n``.
    ``root`` is where forms lead in the end, the word itself if it has none.
    An empty table gives an empty one.
    """
    words = written(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= LEAD * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "forms")
    # Counts grow at least LEAD times with each form, so chains are short; each round doubles what is followed.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, LEAD)))) + 1):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
