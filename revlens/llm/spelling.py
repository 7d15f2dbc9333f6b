"""Group spelling variants: words one edit apart, joined to their commoner forms.

The vocabulary is made into minimised acceptors. An acceptor composed with a
transducer that makes one edit, and with the acceptor again, accepts exactly the
pairs of words one edit apart. Of two such words, either the first half or the
second half is equal, so Spark deals the words out by their first halves, and
reversed by their second halves. Each half leads to one initial state, behind
which the composition is enumerated.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored

MIN_LENGTH = 5
MIN_COUNT = 3
# Words counted in a task before it hands them on, and words in one acceptor.
HELD_WORDS = 300_000
BLOCK_WORDS = 50_000
SLICE_CHARS = 1_000_000
RUN = re.compile("[a-zÀ-ÿ]+")
GAP = re.compile("[^A-Za-zÀ-ÿ]")


def _slices(text: str):
    """A text in slices that end between runs of letters, in lower case (A-Z only)."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + SLICE_CHARS)
        end = gap.start() if gap else len(text)
        # In UTF-8, lower() changes no bytes but those of A-Z.
        yield text[start:end].encode().lower().decode()
        start = end


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``word`` and ``n``: runs of Latin letters in lower case, and how
    often they occur in all texts. Null and empty texts have none."""
    ship_package(docs.sparkSession)

    def run(batches):
        held: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for whole in batch.column(0):
                for part in _slices(whole.as_py() or ""):
                    held.update(RUN.findall(part))
                    if len(held) > HELD_WORDS:
                        yield flush()
                        held.clear()
        yield flush()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _spread(sizes: np.ndarray, starts: np.ndarray):
    """Positions of ragged slices: for each, the slice's number and the position."""
    own = np.repeat(np.arange(len(sizes)), sizes)
    return own, np.arange(len(own)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Acceptor:
    """The minimal acyclic automaton of distinct words in ascending order.

    A word is a sequence of numbers. ``skip`` holds for each arc how many words
    come before those behind it, so the skips along a word's path add up to its
    place in the order.
    """

    def __init__(self, words):
        states: dict = {}
        path: list = [[False]]  # states not yet known in full: final or not, then arcs
        last: tuple = ()

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = tuple(path.pop())
                path[-1].append((last[len(path) - 1], states.setdefault(state, len(states))))

        for word in words:
            shared = 0
            while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
                shared += 1
            close(shared)
            path.extend([False] for _ in word[shared:])
            path[-1][0] = True
            last = word
        close(0)
        states[tuple(path[0])] = self.root = len(states)
        self.final = np.fromiter((s[0] for s in states), bool, len(states))
        sizes = np.fromiter((len(s) - 1 for s in states), np.int64, len(states))
        self.end = np.cumsum(sizes)
        self.start = self.end - sizes
        arcs = np.array([a for s in states for a in s[1:]], np.int64).reshape(-1, 2)
        self.label, self.target = arcs[:, 0], arcs[:, 1]
        self.keys = np.repeat(np.arange(len(states)), sizes) << 32 | self.label
        skip, words_of = [], []
        for state in states:
            n = int(state[0])
            for _, target in state[1:]:
                skip.append(n)
                n += words_of[target]
            words_of.append(n)
        self.skip = np.array(skip, np.int64)

    def arcs(self, states: np.ndarray):
        return _spread(self.end[states] - self.start[states], self.start[states])

    def pairs_one_edit_apart(self) -> np.ndarray:
        """Places of the words that differ in one symbol after their first, or of
        which the second has one more there. Each pair once, as a row of two.

        Follows all paths of the composition together, one symbol a step: those
        without an edit so far, whose two sides are in one state, and those with.
        """
        found = []
        first = np.arange(self.start[self.root], self.end[self.root])
        state, place = self.target[first], self.skip[first]
        edited = [np.empty(0, np.int64)] * 4  # states and places of both sides
        while len(state) or len(edited[0]):
            a, b, at_a, at_b = edited
            own, arc = self.arcs(a)
            wanted = b[own] << 32 | self.label[arc]
            other = np.minimum(np.searchsorted(self.keys, wanted), max(len(self.keys) - 1, 0))
            same = self.keys[other] == wanted if len(wanted) else np.empty(0, bool)
            own, arc, other = own[same], arc[same], other[same]
            going = [self.target[arc], self.target[other], at_a[own] + self.skip[arc], at_b[own] + self.skip[other]]
            own, arc = self.arcs(state)
            after, place_after = self.target[arc], place[own] + self.skip[arc]
            longer = [state[own], after, place[own], place_after]
            mine, later = _spread(self.end[state[own]] - arc - 1, arc + 1)
            replaced = [after[mine], self.target[later], place_after[mine], place[own][mine] + self.skip[later]]
            edited = [np.concatenate(x) for x in zip(going, longer, replaced)]
            done = self.final[edited[0]] & self.final[edited[1]]
            found.append(np.stack([edited[2][done], edited[3][done]], axis=1))
            state, place = after, place_after
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)


def _near(rows: list[tuple]):
    """(word, other word, its count) for the near words of complete groups.

    A row is (group, length, reversed, word, count). In a group for a length,
    words have that length or one symbol more, and equal first halves, or equal
    second halves if reversed; those with both equal are left to the former.
    """
    groups: dict = {}
    coded = []
    for group, length, backwards, word, n in rows:
        half = length - length // 2 if backwards else length // 2
        rest = word[: len(word) - half][::-1] if backwards else word[half:]
        coded.append(((groups.setdefault(group, len(groups)), *map(ord, rest)), length, backwards, word, n))
    coded.sort()
    for i, j in Acceptor([c[0] for c in coded]).pairs_one_edit_apart():
        _, length, backwards, one, n = coded[i]
        _, _, _, other, m = coded[j]
        half = length // 2
        if min(len(one), len(other)) == length and not (backwards and one[:half] == other[:half]):
            yield one, other, m
            yield other, one, n


def near_words(words: DataFrame) -> DataFrame:
    """Columns word, near and near_n, for every two distinct words of ``words``
    (word, n) that differ by one inserted, deleted or replaced code point.

    Words need at least two code points. Null words take no part.
    """
    ship_package(words.sparkSession)
    size = F.char_length("word")
    # Each word meets those as long and one longer, and those one shorter.
    places = F.array(*[
        F.struct((size - less).alias("length"), F.lit(backwards).alias("backwards"))
        for less in (0, 1) for backwards in (False, True)
    ])
    keyed = words.select("word", "n", F.inline(places)).where("length >= 2")
    half = F.floor(F.col("length") / 2).cast("int")
    own = F.when(F.col("backwards"), F.right("word", F.col("length") - half)).otherwise(F.left("word", half))
    keyed = keyed.withColumn("half", own)
    group = ["length", "backwards", "half"]
    keyed = keyed.repartition(*group).sortWithinPartitions(*group).select(*group, "word", "n")

    def run(batches):
        held: list = []
        for batch in batches:
            for length, backwards, half, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                group = (length, backwards, half)
                if len(held) >= BLOCK_WORDS and held[-1][0] != group:
                    yield from _batches(_near(held))
                    held = []
                held.append((group, length, backwards, word, n))
        yield from _batches(_near(held))

    return keyed.mapInArrow(run, "word string, near string, near_n long")


def _batches(rows, size: int = 100_000):
    rows = list(rows)
    for at in range(0, len(rows), size):
        word, near, n = zip(*rows[at : at + size])
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(near), pa.array(n, pa.int64())], ["word", "near", "near_n"])


def follow(links: DataFrame) -> DataFrame:
    """Columns word and root: the last word on the way from form to form.

    ``links`` holds (word, form), form null at the end of a way. Ways have no
    circles. Each pass doubles the steps taken.
    """
    ways = stored(links.select("word", F.coalesce("form", "word").alias("root")), "forms")
    while True:
        onwards = ways.where("word != root").select(F.col("word").alias("root"), F.col("root").alias("_next"))
        onwards = stored(onwards.join(ways.select("root").distinct(), "root"), "forms")
        if onwards.isEmpty():
            return ways
        ways = stored(ways.join(onwards, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "forms")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Add to each word its commoner form and the root that forms lead to.

    ``words`` has distinct words and their counts ``n``. The form of a word is
    the near word with the largest count, the first in code-point order among
    equals, if it occurs at least ``ratio`` (2 or more) times as often; else null.
    Also adds ``n_near``, the number of near words, and ``form_n``.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
    ), "variants")
    return formed.join(follow(formed), "word").select("word", "form", "root", "n", "n_near", "form_n")
