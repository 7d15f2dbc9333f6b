"""Byte-pair merging of many words at once, in numpy.

The symbols of all words lie in one flat array. Each round looks up every
new neighbouring pair by binary search in the sorted pair keys, finds the
lowest rank of each word, and merges that pair in all words together. Words
without a known pair leave the array.
"""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int32).max


class MergeTable:
    """Pairs of symbols that merge, with the rank and the result of each.

    Lower ranks merge first; equal ranks merge from the left.
    """

    def __init__(self, left, right, rank, result):
        left, right = np.asarray(left, np.int64), np.asarray(right, np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.rank = np.asarray(rank, np.int32)[order]
        self.result = np.asarray(result, np.int64)[order]
        # Merging one occurrence can create a pair that goes before the other
        # occurrences. Such ranks merge one occurrence a round.
        first_use = np.full(int(max(self.result.max(), left.max(), right.max())) + 1, NONE, np.int32)
        np.minimum.at(first_use, left[order], self.rank)
        np.minimum.at(first_use, right[order], self.rank)
        early = self.rank[first_use[self.result] <= self.rank]
        self.single = np.isin(self.rank, early)

    def look_up(self, sym, word, at):
        """For the pairs that start at positions ``at``: their index and rank."""
        right = np.minimum(at + 1, len(sym) - 1)
        keys = sym[at] << 32 | sym[right]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (right > at) & (word[right] == word[at])
        return found, np.where(known, self.rank[found], NONE)


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable):
    """Merge every word fully.

    ``symbols`` holds the words one after another, ``lengths`` their sizes (at
    least 1). Returns the same two arrays for the merged words.
    """
    sym, word = symbols.astype(np.int64), np.repeat(np.arange(len(lengths)), lengths)
    pair, rank = table.look_up(sym, word, np.arange(len(sym)))
    done = [(sym[:0], word[:0])]
    while len(sym):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, len(sym)))
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        live = best < NONE
        if not live.all():
            done.append((sym[~live], word[~live]))
            sym, word, pair, rank, best = (x[live] for x in (sym, word, pair, rank, best))
        # Overlapping hits: every other one of a run, from its left end.
        hits = np.flatnonzero(rank == best)
        if not len(hits):
            break
        count = np.arange(len(hits))
        run_start = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) != 1), count, 0))
        first = np.append(True, word[hits[1:]] != word[hits[:-1]])
        hits = hits[np.where(table.single[pair[hits]], first, (count - run_start) % 2 == 0)]
        sym[hits] = table.result[pair[hits]]
        keep = np.ones(len(sym), bool)
        keep[hits + 1] = False
        sym, word, pair, rank = (x[keep] for x in (sym, word, pair, rank))
        # Only pairs beside a merged symbol are new.
        merged = hits - np.arange(len(hits))
        fresh = np.concatenate([merged, merged[merged > 0] - 1])
        pair[fresh], rank[fresh] = table.look_up(sym, word, fresh)
    sym, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return sym[order], np.bincount(word, minlength=len(lengths))


class WordIndex(dict):
    """Numbers words in order of first sight and lists those not yet merged."""

    def __init__(self):
        self.pending: list = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.pending.append(word)
        return number

    def numbers(self, words) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def text_blocks(texts, chars: int = 1_000_000):
    """Lists of texts of about ``chars`` characters each; nulls become empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block
