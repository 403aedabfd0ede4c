"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Exactly one token can end the valid encoding of a byte prefix.  Storing it for
every prefix gives the encoding of the whole piece by walking backwards, and of
every shorter prefix too.  So bytes can be appended, or changed in the middle,
at the cost of the bytes around the change, and the result is exactly what an
encoder that starts afresh would return.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How a text is split; no token crosses a split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
#: A space before other white space: only there, or at the end, does a split depend on what follows.
LOOSE_SPACES = [" " + chr(c) for c in range(0x3001) if chr(c).isspace()]
#: Entries of a cache before it is emptied.
CACHED = 400_000


def space_parts(text: str) -> list[str] | None:
    """The text cut before every space, or None where such parts can't be split on their own."""
    if text.endswith(" ") or any(s in text for s in LOOSE_SPACES):
        return None
    first, *rest = text.split(" ")
    parts = [" " + w for w in rest]
    return [first, *parts] if first else parts


class BytePairs:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self._follows: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, int, int]]] = {}
        self._parts: dict[str, tuple[int, ...]] = {}
        self._pieces: dict[bytes, tuple[int, ...]] = {}

    @classmethod
    def load(cls, path: str) -> BytePairs:
        """Read a file of base64 tokens and ranks, one pair a line."""
        with open(path, "rb") as f:
            return cls({base64.b64decode(t): int(r) for t, r in (line.split() for line in f if line.strip())})

    def merged(self, data: bytes, whole: bool = True) -> list[bytes]:
        """Merge the adjacent pair of lowest rank until none is left, or until two parts are; for short inputs."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > (1 if whole else 2):
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """What stands at the left (0) or right (-1) edge of a token while it is merged together.

        For each such part: its bytes, the rank of the merge that makes it and
        of the one that takes it up (none for the token itself).
        """
        found = self._edges.get((token, side))
        if found is None:
            data, found, until = self.tokens[token], [], 1 << 60
            while len(data) > 1:
                found.append((data, self.ranks[data], until))
                until = self.ranks[data]
                data = self.halves(data)[side]
            found.append((data, -1, until))
            self._edges[token, side] = found
        return found

    def halves(self, data: bytes) -> tuple[bytes, bytes]:
        """The two parts that the last merge of a token joins."""
        parts = self.merged(data, whole=False)
        return parts[0], parts[1]

    def follows(self, a: int, b: int) -> bool:
        """Whether tokens ``a`` and ``b`` stay apart when their bytes are encoded together (a = -1: the start).

        They don't if a part at the right edge of ``a`` and one at the left edge
        of ``b`` exist at the same time and merge before others take them up.
        Of equal merges the left one comes first.
        """
        found = self._follows.get((a, b))
        if found is None:
            if len(self._follows) >= CACHED:
                self._follows.clear()
            found, ranks = True, self.ranks
            for x, made, taken in self.edge(a, -1) if a >= 0 else ():
                for y, made_y, taken_y in self.edge(b, 0):
                    rank = ranks.get(x + y)
                    if rank is not None and rank < taken and rank <= taken_y and made < taken_y and made_y < taken:
                        found = False
            self._follows[a, b] = found
        return found

    def extend(self, data: bytes, last: list[int], end: int) -> None:
        """Add the last tokens of the prefixes of ``data`` up to ``end`` to those of shorter prefixes."""
        ranks, known = self.ranks.get, self._follows.get
        for stop in range(len(last), end + 1):
            for start in range(stop - 1, max(stop - self.longest, 0) - 1, -1):
                token = ranks(data[start:stop])
                if token is not None:
                    ok = known((last[start], token))
                    if self.follows(last[start], token) if ok is None else ok:
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def piece(self, data: bytes) -> tuple[int, ...]:
        """Ids of one piece of a split text; a piece that is a token stays whole."""
        found = self._pieces.get(data)
        if found is None:
            whole = self.ranks.get(data)
            found = (whole,) if whole is not None else tuple(Prefixes(self, data).ids())
            if len(data) < 64:
                self._pieces[data] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a text.  Parts between spaces recur, so their ids are kept for a while."""
        parts, kept = space_parts(text), self._parts
        if parts is None:
            parts = SPLIT.findall(text)
        if len(kept) > CACHED:
            kept.clear()
            self._pieces.clear()
        out = []
        for part in parts:
            ids = kept.get(part)
            if ids is None:
                ids = tuple(chain.from_iterable(self.piece(p.encode("utf-8", "replace")) for p in SPLIT.findall(part)))
                if len(part) < 64:
                    kept[part] = ids
            out.append(ids)
        return list(chain.from_iterable(out))

    def decode(self, ids) -> bytes:
        """The bytes of a list of ids."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids])


class Prefixes:
    """The encoding of a byte string together with that of all its prefixes."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        self.data += more
        self.pairs.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:stop]``.

        A prefix's token depends only on as many bytes and tokens before it as
        the longest token has.  Once that many in a row are as before, so is the rest.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, same = old[: start + 1], 0
        for i in range(start + 1, len(self.data) + 1):
            if same >= self.pairs.longest:
                self.last += old[i - shift :]
                break
            self.pairs.extend(self.data, self.last, i)
            same = same + 1 if i > start + len(new) and self.last[i] == old[i - shift] else 0

    def ids(self, end: int | None = None) -> list[int]:
        """Ids of the prefix of ``end`` bytes, by default of all."""
        end, out = len(self.data) if end is None else end, []
        while end:
            out.append(self.last[end])
            end -= len(self.pairs.tokens[out[-1]])
        return out[::-1]


@lru_cache(maxsize=2)
def vocabulary(path: str | None = None) -> BytePairs:
    """A rank file, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR; kept while the process lives."""
    return BytePairs.load(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encode(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and token ``ids`` of every whole text; a null or empty text has none.

    ``ranks`` is the path of a rank file that every machine can open.
    """

    def run(batches):
        pairs = vocabulary(ranks)
        for batch in batches:
            # A few texts at a time, so that long ones don't pile up.
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                rows = [np.array(pairs.encode(t or ""), np.int32) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to ``doc_id`` and ``ids``."""

    def run(batches):
        pairs = vocabulary(ranks)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                data = [pairs.decode(ids or ()) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(data, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
