"""Pack tokenised documents into sequences of a fixed length by bulk best fit.

Documents are range-sorted by length over the cluster.  Then lengths take their
turn, the largest first: all documents of one length go, at once, to the
tightest gaps that hold them, and open new sequences when none does.  Which
document gets which gap is settled by its rank in the sorted order.  A turn
needs only how many documents have a length and how many sequences have a gap,
at most as many numbers as a sequence has tokens, so turns take no time; the
placement itself runs in parallel over all documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from rebuy.llm.bpe import PATTERN, vocabulary
from rebuy.llm.common import persisted

#: Tokens of a sequence, and the id that ends a document.
CAPACITY, END = 1024, 2


@lru_cache(maxsize=2)
def encoder(path: str | None = None) -> Encoding:
    """An encoder over a file of ranks, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.

    Strings of special tokens are ordinary text to it.
    """
    return Encoding("packing", pat_str=PATTERN, mergeable_ranks=vocabulary(path).ranks, special_tokens={})


def cuts(n: int, capacity: int) -> list[int]:
    """Where the pieces of ``n`` tokens begin: all are full but the first."""
    head = n % capacity
    return [0, *range(head, n, capacity)] if head else list(range(0, n, capacity))


def pieces(documents: DataFrame, path: str | None = None, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Cut every document's tokens, with ``end`` after them, into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32``, the checksum of the piece's ids as little-endian 32-bit
    numbers.  A null or empty text is the end alone.
    """

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = []
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(lo, 500).columns)):
                    ids = np.append(encoder(path).encode_ordinary(text or ""), end).astype("<u4")
                    starts = cuts(len(ids), capacity)
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                names, kinds = ("doc_id", "piece", "start", "length", "ids_crc32"), (pa.int64(), pa.int32(), *[pa.int64()] * 3)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=list(names))

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` documents of each length, the largest first, into the tightest gaps.

    Returns rows of (first rank, first sequence, offset), sorted by rank.  Ranks
    count documents by ascending length; documents from one rank up to the next
    row's go to consecutive sequences at the same offset.
    """
    ranks = dict(zip(sorted(counts), np.cumsum([0, *(counts[s] for s in sorted(counts))]).tolist()))
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence, number of sequences
    gaps: list[int] = []  # those in use, ascending
    out, opened = [], 0

    def give(gap: int, first: int, n: int) -> None:
        if n and gap:
            if not runs[gap]:
                insort(gaps, gap)
            runs[gap].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = ranks[size], counts[size]
        while left:
            at = bisect_left(gaps, size)
            if at < len(gaps):
                gap = gaps[at]
                first, n = runs[gap].pop()
                if not runs[gap]:
                    gaps.pop(at)
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // size))
                opened += n
            each = gap // size
            full, rest = min(n, left // each), 0
            if full < n:
                rest = left - full * each
                give(gap - rest * size, first + full, 1) if rest else None
                give(gap, first + full + bool(rest), n - full - bool(rest))
            for k in range(each if full else 0):
                out.append((rank, first, capacity - gap + k * size))
                rank += full
            for k in range(rest):
                out.append((rank, first + full, capacity - gap + k * size))
                rank += 1
            give(gap - each * size, first, full)
            left -= full * each + rest
    return np.array(sorted(out), np.int64).reshape(-1, 3)


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``items``, which have ``doc_id``, ``piece`` and ``length``.

    Every item has 1 to ``capacity`` tokens.  Sequences are filled from offset 0
    without gaps.  Other columns stay as they are.  Equal rows are packed each on
    its own.  An empty table gives an empty table.
    """
    columns = items.columns
    place = "__place"
    # Range-sorting reads its input twice, once for a sample: the items are written first.
    ordered = persisted(
        persisted(items).repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length", "doc_id", "piece")
        .withColumn(place, F.monotonically_increasing_id())
    )
    # A length is spread over neighbouring partitions only: about as many rows as partitions and lengths.
    part = F.shiftright(place, 33)
    found = ordered.groupBy(part.alias("part"), "length").count().orderBy("part").collect()
    counts, sizes = defaultdict(int), defaultdict(int)
    for r in found:
        counts[r["length"]] += r["count"]
        sizes[r["part"]] += r["count"]
    if counts and not (1 <= min(counts) and max(counts) <= capacity):
        raise ValueError(f"items must have 1 to {capacity} tokens")
    parts = np.array(sorted(sizes), np.int64)
    before = np.cumsum([0, *(sizes[p] for p in parts.tolist())])[:-1]
    plan = ordered.sparkSession.sparkContext.broadcast((parts, before, best_fit(counts, capacity)))

    def put(batches):
        parts, before, moves = plan.value
        for batch in batches:
            place = batch.column(0).to_numpy()
            rank = before[np.searchsorted(parts, place >> 33)] + (place & ((1 << 33) - 1))
            first, sequence, offset = moves[np.searchsorted(moves[:, 0], rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(sequence + rank - first), pa.array(offset)],
                names=[*columns, "sequence_id", "offset"],
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema.fields)
    return ordered.select(place, *[f"`{c}`" for c in columns]).mapInArrow(put, f"{kinds}, sequence_id long, offset long")
