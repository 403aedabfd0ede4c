"""Find stretches of a text that repeat the same words over and over, and cut them to one turn.

Suffixes of all texts of a batch are sorted by doubling, which also names every
block of 2, 4, 8, ... words.  A stretch that goes through its period three times
holds a block, at a multiple of its length, that occurs again one period later,
less than two block lengths away.  A wavelet tree over the suffix order finds the
next occurrences of each such block.  Where they overlap by half or more they
form an arithmetic progression, which is passed over as a whole.  Distances
between occurrences and between the ends of progressions are candidate periods;
each is then extended word by word, as far as it holds.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The shortest stretch in words, and how often it goes through its period at least.
MIN_WORDS, TURNS = 24, 3
#: Words of the shortest blocks: 2 ** 3.
BASE = 3
#: Words that are sorted together, unless a single text has more.
BATCH_WORDS = 250_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def named_blocks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and for each k the names of the blocks of 2**k symbols from each position on.

    A name is the place in the order where suffixes with that block begin.  The
    last names are all different.  Suffixes that differ already aren't sorted again.
    """
    n = len(symbols)
    order, slots, name = np.argsort(symbols, kind="stable"), np.arange(n), np.zeros(n, np.int64)
    names, step = [], 0
    while len(slots):
        at = order[slots]
        # One number for both halves of a block; before the first turn, the symbol itself.
        both = name[at] * (n + 1) + name[at + step] if step else symbols[at]
        by = np.argsort(both, kind="stable")
        at, both = at[by], both[by]
        order[slots] = at
        new = np.append(True, both[1:] != both[:-1])
        name = name.copy()
        name[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        names.append(name)
        slots = slots[~(new & np.append(new[1:], True))]
        step = 2 * step or 1
    return order, names


class WaveletTree:
    """Finds the next larger number within any range of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.size, self.levels = len(values), []
        for bit in reversed(range(int(values.max()).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.append(0, np.cumsum(~ones))
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def _below(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many numbers of each range are under ``least``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b, one = zeros[low], zeros[high], (least >> bit & 1).astype(bool)
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest number from ``least`` on in places ``low`` to ``high``; ``none`` if there isn't any."""
        top = (1 << len(self.levels)) - 1
        rank = np.where(least > top, high - low, self._below(low, high, np.minimum(least, top)))
        some = rank < high - low
        low, high, rank = low[some], high[some], rank[some]
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            value |= one.astype(np.int64) << bit
            rank = rank - np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        found = np.full(len(some), none)
        found[some] = value
        return found


def stretch(names: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around ``at`` in which symbols ``period`` apart are equal."""
    low, high = at.copy(), at.copy()
    for k in reversed(range(len(names))):
        size, name = 1 << k, names[k]
        before = np.maximum(low - size, 0)
        low -= np.where((low >= size) & (name[before] == name[before + period]), size, 0)
        high += np.where(name[high] == name[high + period], size, 0)
    return low, high + period


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows of start, end and smallest period of every run; the last symbol of each text is its own."""
    none = np.empty((0, 3), np.int64)
    order, names = named_blocks(symbols)
    if len(names) < BASE + 2:
        return none
    n = len(symbols)
    sizes = [np.bincount(name, minlength=n) for name in names]
    # Only suffixes whose shortest block occurs again can answer a query.
    again = sizes[BASE][names[BASE][order]] > 1
    tree, place = WaveletTree(order[again]), np.append(0, np.cumsum(again))
    blocks = []
    for k in range(BASE, len(names) - 1):
        at = np.arange(0, n, 1 << k)
        low = names[k][at]
        size = sizes[k][low]
        keep = size > 1
        blocks.append(np.stack([at, np.full(len(at), 1 << k), place[low], place[np.minimum(low + size, n)]])[:, keep])
    at, size, low, high = np.concatenate(blocks, axis=1)
    found = []

    def suggest(at: np.ndarray, period: np.ndarray) -> None:
        fits = (period > 0) & (period < 2 * n)
        at, period = at[fits], period[fits]
        inside = at + period < n
        at, period = at[inside], period[inside]
        start, end = stretch(names, at, period)
        long = end - start >= np.maximum(MIN_WORDS, TURNS * period)
        found.append(np.stack([start, end, period], axis=1)[long])

    # Periods shorter than the shortest block show in the block's very next occurrence.
    short = size == 1 << BASE
    suggest(at[short], tree.successor(low[short], high[short], at[short] + 1, 4 * n) - at[short])
    least = at + size
    while len(at):
        near = tree.successor(low, high, least, 4 * n)
        keep = near < at + 2 * size
        at, size, low, high, near = (x[keep] for x in (at, size, low, high, near))
        suggest(at, near - at)
        least = tree.successor(low, high, near + 1, 4 * n)
        row = np.flatnonzero(2 * (least - near) <= size)
        step = (least - near)[row]
        one, other = stretch(names, at[row], step), stretch(names, near[row], step)
        for a, b in zip(one, other):
            suggest(at[row], b - a)
        least[row] = other[1] - size[row] + 1
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # The same stretch also has all multiples of its period.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]


def judge(texts: list[list[bytes]]) -> list[tuple[list[dict], bytes]]:
    """For each text, given as its words: its runs, and the text with one turn of each."""
    ids = defaultdict(count().__next__)
    long = [k for k, words in enumerate(texts) if len(words) >= MIN_WORDS]
    runs = {}
    if long:
        words = [np.fromiter(map(ids.__getitem__, texts[k]), np.int64, len(texts[k])) for k in long]
        # Texts share no symbols, and each ends in one that it has only once.
        symbols = np.concatenate([np.append(w, len(ids)) + i * (len(ids) + 1) for i, w in enumerate(words)])
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        found = find_runs(symbols)
        owner = np.searchsorted(starts, found[:, 0], "right") - 1
        for i, (start, end, period) in zip(owner.tolist(), found.tolist()):
            runs.setdefault(long[i], []).append((start - int(starts[i]), end - start, period))
    out = []
    for k, words in enumerate(texts):
        own = sorted(runs.get(k, []), key=lambda r: (r[0], r[2]))
        if own:
            change = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                change[start + period] += 1
                change[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        out.append(([dict(zip(("start", "length", "period"), r)) for r in own], b" ".join(words)))
    return out


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each text by start and period, and ``collapsed``, the text with one turn of each.

    Words are what stands between blanks and line breaks.  A run is a stretch of at
    least 24 words with smallest period p, at least three times as long as p, in
    which words p apart are equal and which can't be made longer.  ``collapsed``
    keeps the words in no run or in the first p of all their runs, joined by one
    blank.  A null or empty text has no runs and collapses to an empty one.  Every
    row is judged by itself, so ids may be null or repeated.
    """
    def run(batches):
        for batch in batches:
            texts, size, first = [], 0, 0
            for row in range(batch.num_rows):
                texts.append((batch.column(1)[row].as_py() or b"").split())
                size += len(texts[-1])
                if size >= BATCH_WORDS or row == batch.num_rows - 1:
                    runs, collapsed = zip(*judge(texts))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(texts)), pa.array(runs, ARROW_RUNS), pa.array(collapsed, pa.binary())],
                        names=["doc_id", "runs", "collapsed"])
                    texts, size, first = [], 0, row + 1

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {key}, runs {RUNS}, collapsed binary"
    ).withColumn("collapsed", F.col("collapsed").cast("string"))
