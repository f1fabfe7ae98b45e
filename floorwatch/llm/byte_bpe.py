"""Byte-level BPE encoding and decoding with given merge ranks.

A text is cut into pre-tokens by the vocabulary's split pattern.  Each pre-token is looked
up in two tiers: a minimal perfect hash answers at once for pre-tokens that are vocabulary
entries as a whole; the rest are merged from their bytes with a heap of candidate pairs over
a linked list, O(n log n) in the pre-token's length.  Nothing is trained here.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Split pattern of the published 50k byte-level vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pre-tokens whose ids a Python worker remembers before it starts afresh.
MEMO_SIZE = 400_000

#: Rows that are coded before they are handed on, so that few ids wait in a Python worker.
SLICE_ROWS = 500


def read_ranks(path: str) -> list[bytes]:
    """The entries of a rank file (base64 bytes and rank per line) in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    entries = [b""] * len(pairs)
    for entry, rank in pairs:
        entries[int(rank)] = base64.b64decode(entry)
    return entries


class PerfectHash:
    """Minimal perfect hash of a fixed key list: ``index(key)`` is its position, or -1.

    Keys fall into buckets; each bucket stores a displacement that sends its keys to free
    slots, largest buckets first, and buckets of one key store their slot directly.
    """

    def __init__(self, keys: list[bytes]):
        self.keys, self.size = keys, len(keys)
        self.buckets = max(1, self.size // 3)
        self.shift = [0] * self.buckets
        self.slots = [-1] * self.size
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [xxhash.xxh64_intdigest(key) for key in keys]
        for position, h in enumerate(hashes):
            members[h % self.buckets].append(position)
        free = 0
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            if len(members[bucket]) > 1:
                move = 1
                while True:
                    places = [self._place(hashes[i], move) for i in members[bucket]]
                    if len(set(places)) == len(places) and all(self.slots[p] < 0 for p in places):
                        break
                    move += 1
                self.shift[bucket] = move
                for i, place in zip(members[bucket], places):
                    self.slots[place] = i
            elif members[bucket]:
                while self.slots[free] >= 0:
                    free += 1
                self.slots[free] = members[bucket][0]
                self.shift[bucket] = -free - 1

    def _place(self, h: int, move: int) -> int:
        mixed = (h ^ move * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
        return (mixed >> 24) % self.size

    def index(self, key: bytes) -> int:
        if not self.size:
            return -1
        h = xxhash.xxh64_intdigest(key)
        move = self.shift[h % self.buckets]
        found = self.slots[-move - 1 if move < 0 else self._place(h, move)]
        return found if self.keys[found] == key else -1


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, whole: PerfectHash, pattern: str = SPLIT_PATTERN, memo_size: int = MEMO_SIZE):
        self.whole = whole
        ranks = {entry: rank for rank, entry in enumerate(whole.keys)}
        self.bytes = [ranks.get(bytes([b]), -1) for b in range(256)]
        #: Two adjacent pieces, as left << 20 | right -> the entry they make together.
        self.pairs = {ranks[entry[:i]] << 20 | ranks[entry[i:]]: rank for entry, rank in ranks.items()
                      for i in range(1, len(entry)) if entry[:i] in ranks and entry[i:] in ranks}
        self.split = regex.compile(pattern).findall
        self.memo = _Memo(self, memo_size)

    def merged(self, token: bytes) -> list[int]:
        """Ids of a pre-token, merging its lowest-ranked adjacent pair first, leftmost on ties."""
        pairs, pushed, popped = self.pairs.get, heapq.heappush, heapq.heappop
        ids = [self.bytes[b] for b in token]
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        # joins[i]: rank of the piece at i joined with the next one, -1 if they don't join.
        joins = [pairs(a << 20 | b, -1) for a, b in zip(ids, ids[1:])]
        joins.append(-1)
        # A candidate is one integer, rank first and position second, so that the heap compares fast.
        heap = [rank << 40 | i for i, rank in enumerate(joins) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            found = popped(heap)
            i, rank = found & 0xFFFFFFFFFF, found >> 40
            if joins[i] != rank:
                continue  # one of the two pieces has grown or gone since
            j = after[i]
            ids[i], ids[j], joins[j] = rank, -1, -1
            after[i] = k = after[j]
            before[k] = i
            joins[i] = joined = pairs(rank << 20 | ids[k], -1) if k < size else -1
            if joined >= 0:
                pushed(heap, joined << 40 | i)
            if i:
                h = before[i]
                joins[h] = joined = pairs(ids[h] << 20 | rank, -1)
                if joined >= 0:
                    pushed(heap, joined << 40 | h)
        return [i for i in ids if i >= 0]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for a null or empty one."""
        return np.frombuffer(b"".join(map(self.memo.__getitem__, self.split(text or ""))), "<u4")


class _Memo(dict):
    """Packed ids of the pre-tokens seen lately."""

    def __init__(self, codec: Codec, size: int):
        super().__init__()
        self.codec, self.size = codec, size

    def __missing__(self, token: str) -> bytes:
        raw = token.encode("utf-8", "surrogatepass")
        whole = self.codec.whole.index(raw)
        ids = [whole] if whole >= 0 else self.codec.merged(raw)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(token) <= 64:
            if len(self) >= self.size:
                self.clear()
            self[token] = packed
        return packed


_codecs: dict[int, Codec] = {}


def _in_slices(coded: Callable[[pd.Series], pd.Series], batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield coded(batch.iloc[start:start + SLICE_ROWS])


def bytes_of(entries: list[bytes], ids: Iterable[int]) -> bytes:
    return b"".join(map(entries.__getitem__, ids))


def _codec(shared) -> Codec:
    """One codec per Python worker and broadcast vocabulary."""
    if shared.value[0] not in _codecs:
        _codecs.clear()
        _codecs[shared.value[0]] = Codec(*shared.value[1:])
    return _codecs[shared.value[0]]


class ByteBPE:
    """DataFrame encoder and decoder for one rank file.

    The vocabulary (a fixed file of about a megabyte) is read once and broadcast.  ``encode``
    adds the ids of a text column and ``decode`` the UTF-8 bytes of an id column; a null or
    empty text has no ids, no ids give no bytes, and repeated rows give repeated results.
    Other columns pass through; a column of the added name is replaced.

    Decoding and :func:`ids_digest` are functions of the same kind over the same column, so that
    Spark runs both in one Python worker and sends it the ids once.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        entries = read_ranks(ranks_path)
        mark = xxhash.xxh64_intdigest(b"\n".join(entries) + pattern.encode())
        self._shared = spark.sparkContext.broadcast((mark, PerfectHash(entries), pattern))

    def encode(self, docs: DataFrame, text: str = "text", ids: str = "ids") -> DataFrame:
        shared = self._shared

        @F.pandas_udf("array<int>")
        def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(shared)
            return _in_slices(lambda part: part.map(lambda t: codec.encode(t).view("<i4")), texts)

        return docs.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))

    def decode(self, docs: DataFrame, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
        shared = self._shared

        @F.pandas_udf("binary")
        def joined(rows: pd.Series) -> pd.Series:
            entries = shared.value[1].keys
            return rows.map(lambda row: b"" if row is None else bytes_of(entries, row.tolist()))

        return docs.withColumn(decoded, joined(ids))


@F.pandas_udf(StringType())
def ids_digest(rows: pd.Series) -> pd.Series:
    """SHA-256 of ids written as little-endian unsigned 32-bit integers."""
    return rows.map(lambda row: sha256(row.astype("<u4").tobytes()).hexdigest())
