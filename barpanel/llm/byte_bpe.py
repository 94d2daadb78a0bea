"""Byte-level BPE: encode texts to token ids and decode them, from a rank file.

Each match of the split pattern is encoded separately, in two tiers. A minimal
perfect hash over the vocabulary answers matches that are tokens themselves.
The rest are merged pair by pair: a heap yields the lowest-ranked pair, and a
linked list over the bytes makes each merge cost O(log n), so that one very
long match stays cheap.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barpanel.llm.columns import with_text_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PerfectHash:
    """Minimal perfect hash from byte strings to values: n keys fill exactly n slots.

    Keys fall into buckets. Buckets of several keys, largest first, search for
    a displacement that puts all their keys on free slots; buckets of one key
    take the slots left over. A lookup computes one hash and compares one key.
    """

    def __init__(self, values: dict[bytes, int]):
        n = max(1, len(values))
        self.size, self.buckets = n, n // 3 + 1
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for key in values:
            h = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(h % self.buckets, []).append((h, key))
        self.shift = [0] * self.buckets
        slots: list[bytes | None] = [None] * n
        singles = []
        for bucket, members in sorted(groups.items(), key=lambda g: -len(g[1])):
            if len(members) == 1:
                singles.append((bucket, members[0][1]))
                continue
            d = 0
            while True:
                d += 1
                places = {self._slot(h, d) for h, _ in members}
                if len(places) == len(members) and all(slots[p] is None for p in places):
                    break
            self.shift[bucket] = d
            for h, key in members:
                slots[self._slot(h, d)] = key
        free = (i for i, key in enumerate(slots) if key is None)
        for bucket, key in singles:
            place = next(free)
            self.shift[bucket] = -place - 1
            slots[place] = key
        self.keys = slots
        self.values = [values[key] if key is not None else -1 for key in slots]

    def _slot(self, h: int, d: int) -> int:
        return ((h >> 20) ^ (d * 0x9E3779B97F4A7C15)) % 0xFFFFFFFFFFFFFFC5 % self.size

    def get(self, key: bytes) -> int:
        """The key's value, or -1 for a string that is no key."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.buckets]
        place = -d - 1 if d < 0 else self._slot(h, d)
        return self.values[place] if self.keys[place] == key else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match by repeated merging of its lowest-ranked, then leftmost, pair."""
    n, rank_of = len(piece), ranks.get
    end = list(range(1, n + 1))  # end of the part that starts here; 0 once it has been merged away
    before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank_of(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        middle = end[left]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[left], end[middle] = stop, 0
        if stop < n:
            before[stop] = left
            if (r := rank_of(piece[left : end[stop]])) is not None:
                heapq.heappush(heap, (r, left, end[stop]))
        if (first := before[left]) >= 0 and (r := rank_of(piece[first:stop])) is not None:
            heapq.heappush(heap, (r, first, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class ByteBpe:
    """Encoder and decoder of one vocabulary. Every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        self.table, self.ranks = PerfectHash(ranks), ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern

    def session(self) -> _Session:
        return _Session(self)


class _Session(dict):
    """Packed ids of blank-led words, filled on demand.

    A single blank between two other characters always starts a match, so
    texts are cut there first and most words are answered from memory.
    """

    def __init__(self, model: ByteBpe):
        super().__init__()
        self.find = regex.compile(model.pattern).findall
        self.uneven = re.compile(r" \s|\s ").search
        self.whole, self.ranks, self.tokens = model.table.get, model.ranks, model.tokens

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self[word] = self._matches(" " + word)
        return packed

    def _matches(self, text: str) -> bytes:
        ids = []
        for match in self.find(text):
            piece = match.encode()
            whole = self.whole(piece)
            if whole >= 0:
                ids.append(whole)
            else:
                ids += merge_bytes(piece, self.ranks)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self.uneven(text):
            return self._matches(text)
        first, *words = text.split(" ")
        return self._matches(first) + b"".join(map(self.__getitem__, words))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    keep: list[str] | None = None,
    decode: bool = False,
) -> DataFrame:
    """Add ``ids`` (binary) and ``n_tokens`` (long) to every row, and ``decoded`` (binary) on request.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the
    form in which training jobs map them into memory; ``decoded`` is what they
    decode to, the text's own UTF-8 bytes. Null and empty texts have no ids.
    Repeated rows are encoded alike; input columns named like a result column
    are replaced. The rank file is read where the job starts and sent to the
    executors; it is as large as the vocabulary.
    """
    fields = [T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
    if decode:
        fields.append(T.StructField("decoded", T.BinaryType()))
    model = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path), pattern))

    def start():
        session = model.value.session()

        def run(texts):
            packed = [session.encode(t.decode()) if t else b"" for t in texts]
            columns = [packed, [len(p) // 4 for p in packed]]
            if decode:
                columns.append([session.decode(np.frombuffer(p, "<u4").tolist()) for p in packed])
            return columns

        return run

    return with_text_columns(docs, text, fields, start, keep)
