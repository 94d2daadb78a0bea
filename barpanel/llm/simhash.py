"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents link if at most ``max_bits`` differ.
Linked fingerprints then agree in at least ``8 - max_bits`` of their eight
bytes. Posting lists of single byte values would hold 1/256 of the corpus
each, so the inverted index lists combinations of positional bytes, chosen so
that linked fingerprints always meet in one list. Inside a list the bytes that
two fingerprints share are tallied, pairs below the guaranteed number are
dropped and the rest verified bit by bit.

Equal fingerprints are one entry of the index, however many documents carry
them, and a list gives off one link per entry, to the least entry it is
connected with, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barpanel.config import run_folder
from barpanel.llm.columns import quoted, with_text_columns
from barpanel.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Comparisons held in memory at a time.
_BLOCK = 1 << 22


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 digests of all word shingles; 0 without words.

    A-Z is lower-cased, words are separated by ASCII white space, and repeated
    shingles count each time. A bit is set if more than half of the digests
    set it. A text of fewer words is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])[: len(words) - shingle_words + 1]
    digest, spans = xxhash.xxh64_intdigest, zip(starts.tolist(), stops[shingle_words - 1 :].tolist(), strict=True)
    digests = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(digests), 1 << 16):
        part = digests[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(digests), bitorder="little").view("<u8")[0])


def key_masks(max_bits: int) -> list[int]:
    """Bit masks of the byte combinations under which the index lists a fingerprint.

    Of the two halves of four bytes, one holds at most half of the differing
    bytes; all combinations of the bytes that are left equal there are listed.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("fingerprints can be indexed for at most 7 differing bits")
    equal = 4 - max_bits // 2
    return [sum(0xFF << 8 * (half + i) for i in of) for half in (0, 4) for of in combinations(range(4), equal)]


def _groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Index of the least entry that each entry of one posting list is connected with."""
    octets = prints.view(np.uint8).reshape(-1, 8)
    n = len(prints)
    rows = max(1, _BLOCK // n)
    left, right = [], []
    for i in range(0, n, rows):
        shared = sum(octets[i : i + rows, None, k] == octets[None, :, k] for k in range(8))
        a, b = np.nonzero(np.triu(shared >= 8 - max_bits, i + 1) if not i else shared >= 8 - max_bits)
        a = a + i
        close = (a < b) & (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits)
        a, b = _forest(a[close], b[close], n)
        left.append(a)
        right.append(b)
    return _roots(np.concatenate(left), np.concatenate(right), n)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as connect the same entries."""
    root = _roots(a, b, n)
    moved = np.flatnonzero(root != np.arange(n))
    return root[moved], moved


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of the posting lists of a partition sorted by list."""

    def links(lists: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.any(lists[1:] != lists[:-1], axis=1)) + 1
        bounds = np.concatenate([[0], edges, [len(prints)]])
        found = [(prints[:0], prints[:0])]
        for i in np.flatnonzero(np.diff(bounds) > 1).tolist():
            own = prints[bounds[i] : bounds[i + 1]]
            root = _groups(own, max_bits)
            moved = root != np.arange(len(own))
            found.append((own[moved], own[root[moved]]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = np.stack([batch.column(0).to_numpy().astype(np.int64), batch.column(1).to_numpy()], axis=1)
        prints = batch.column(2).to_numpy().view(np.uint64)
        cut = int(np.flatnonzero(np.any(lists != lists[-1], axis=1))[-1]) + 1 if np.any(lists != lists[-1]) else 0
        if held and (cut or np.any(held[-1][0][-1] != lists[0])):
            held.append((lists[:cut], prints[:cut]))
            yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held = []
        elif cut:
            yield links(lists[:cut], prints[:cut])
        held.append((lists[cut:], prints[cut:]))
    if held:
        yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per input row: the id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over
    links, the document itself included. Texts without words, null among them,
    have fingerprint 0, which links like any other. Rows with a null id take
    part; a component of such rows only has a null ``component_id``. Repeated
    rows give repeated results. The fingerprints are stored in the shared run
    folder and read back, so texts are hashed once.
    """
    spark = docs.sparkSession
    fields = [T.StructField("fingerprint", T.LongType())]

    def start():
        return lambda texts: [
            pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))
        ]

    own = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text"))
    path = run_folder(spark, "fingerprints")
    with_text_columns(own, "text", fields, start, ["id"]).write.parquet(path)
    prints = spark.read.parquet(path)

    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    # An eager copy: three steps read it, and it holds one row per distinct fingerprint.
    distinct = distinct.checkpoint()
    masks = [m - (1 << 64) if m >> 63 else m for m in key_masks(max_bits)]
    keys = F.array(*[F.struct(F.lit(i).alias("m"), F.col("fingerprint").bitwiseAND(m).alias("v")) for i, m in enumerate(masks)])
    lists = distinct.select(F.explode(keys).alias("k"), "fingerprint").select("k.m", "k.v", "fingerprint")
    lists = lists.repartition("m", "v").sortWithinPartitions("m", "v", "fingerprint")
    links = lists.mapInArrow(lambda batches: _links(batches, max_bits), "a bigint, b bigint")

    linked = connected_components(links)
    groups = distinct.join(linked, distinct.fingerprint == linked.node, "left")
    groups = groups.select("fingerprint", "first_id", "n", F.coalesce("root", "fingerprint").alias("root"))
    firsts = groups.where("root <> fingerprint OR n > 1 OR first_id IS NULL").select("root").distinct()
    least = groups.join(firsts, "root", "left_semi").groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(least, "root").select("fingerprint", "component_id")
    # A document that is alone in its component keeps its own id.
    result = prints.join(named, "fingerprint", "left")
    return result.select(
        F.col("id").alias(doc_id), "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
