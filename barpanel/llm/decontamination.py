"""Find benchmark passages in documents with a positional inverted index.

The index is partitioned by document: each task stores, for the documents it
holds, the positions of every benchmark word. A benchmark window (a run of
consecutive words) is answered from its rarest word's postings. Each posting
minus the word's offset in the window is a possible start; the lists of the
other words, adjusted by their own offsets, are intersected with it from rare
to common. What is left are exact phrase matches. Other starts near
which all of the rarest words have their places are proximity matches.

Windows travel to the data in blocks of bounded size, so no text is shuffled
and a frequent word or a much-copied passage stays in the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barpanel.config import run_folder
from barpanel.llm.columns import free_name, other_columns, quoted, with_text_columns

WINDOW = 10
# Benchmark text that is broadcast at a time.
BLOCK_BYTES = 16 << 20
# A proximity match holds all but one of so many words of a window, those that are rarest in the benchmark.
NEAR_WORDS = 5
# Places by which each of them may be off.
NEAR_SLACK = 3

# Lower-cases A-Z and blanks all other ASCII characters except digits and a-z; bytes of other characters stay.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

MATCHES = T.ArrayType(
    T.StructType(
        [
            T.StructField("item", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("exact", T.BooleanType()),
        ]
    ),
    False,
)


def words_of(text: bytes | None) -> list[bytes]:
    """Words made of ASCII letters (lower-cased), digits and all non-ASCII characters."""
    return text.translate(_FOLD).split() if text else []


class Windows:
    """Distinct windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of((text or "").encode())]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[i : i + window]), set()).add(item)
        self.items = [sorted(of) for of in found.values()]
        self.length = np.array([len(w) for w in found], np.int32)
        self.words = np.zeros((len(found), window), np.int32)
        for i, w in enumerate(found):
            self.words[i, : len(w)] = w
        # Rarity must not depend on the texts at hand, or the same text would match in one task and not in another.
        often = np.bincount(self.words.ravel(), minlength=len(self.ids) + 1)
        often[0] = np.iinfo(np.int64).max
        self.rare = np.argsort(often[self.words], axis=1, kind="stable")[:, :NEAR_WORDS]

    def search(self, docs: list[list[bytes]]) -> Iterator[tuple[int, int, int, int, bool]]:
        """Matches as (document, window, start, end, exact), positions counted in words of the document."""
        counts = np.array([len(d) for d in docs], np.int64)
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        if not total or not len(self.length):
            return
        get = self.ids.get
        text = np.fromiter((get(w, 0) for d in docs for w in d), np.int32, total)
        # Postings: positions sorted by word, and where each word's list starts.
        held = np.flatnonzero(text)
        postings = held[np.argsort(text[held], kind="stable")]
        sizes = np.bincount(text[held], minlength=len(self.ids) + 1)
        begins = np.cumsum(sizes) - sizes

        rarity = np.where(self.words > 0, sizes[self.words], np.iinfo(np.int64).max)
        order = np.argsort(rarity, axis=1, kind="stable")
        live = np.flatnonzero(rarity.min(axis=1) > 0)
        rarest = self.words[live, order[live, 0]]
        n = sizes[rarest]
        window = np.repeat(live, n)
        place = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        start = postings[np.repeat(begins[rarest], n) + place] - order[window, 0]

        doc = np.searchsorted(ends, start + order[window, 0], side="right")
        first, last = ends[doc] - counts[doc], ends[doc]
        inside = (start >= first) & (start + self.length[window] <= last)
        exact_window, exact_start, exact_doc = window[inside], start[inside], doc[inside]
        for k in range(1, self.words.shape[1]):
            at = order[exact_window, k]
            word = self.words[exact_window, at]
            same = (word == 0) | (text[np.minimum(exact_start + at, total - 1)] == word)
            exact_window, exact_start, exact_doc = exact_window[same], exact_start[same], exact_doc[same]
        for w, s, d in zip(exact_window.tolist(), exact_start.tolist(), exact_doc.tolist(), strict=True):
            base = int(ends[d] - counts[d])
            yield d, w, s - base, s - base + int(self.length[w]), True

        # A word is near its place if its sorted postings hold one within the slack, in the same document. One of the
        # rare words may be missing, so possible starts come from two of them.
        keys = text[postings].astype(np.int64) * total + postings
        long = np.flatnonzero(self.length >= NEAR_WORDS)
        starts = []
        for k in range(2 if len(long) else 0):
            word = self.words[long, self.rare[long, k]]
            n = sizes[word]
            window = np.repeat(long, n)
            place = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
            at = postings[np.repeat(begins[word], n) + place]
            starts.append(np.stack([window, at - self.rare[window, k], np.searchsorted(ends, at, side="right")]))
        window, start, doc = np.concatenate(starts, axis=1) if starts else np.zeros((3, 0), np.int64)
        first, last, missing = ends[doc] - counts[doc], ends[doc], np.zeros(len(doc), np.int64)
        for k in range(NEAR_WORDS if len(doc) else 0):
            at = self.rare[window, k]
            low = np.maximum(start + at - NEAR_SLACK, first)
            base = self.words[window, at].astype(np.int64) * total
            i = np.searchsorted(keys, base + low)
            hit = keys[np.minimum(i, len(keys) - 1)] - base
            near = (i < len(keys)) & (hit >= low) & (hit <= np.minimum(start + at + NEAR_SLACK, last - 1))
            missing = missing + ~near
            ok = missing <= 1
            window, start, doc, first, last, missing = (x[ok] for x in (window, start, doc, first, last, missing))
        # Both words may have led to the same start.
        _, once = np.unique(np.stack([window, start, doc]), axis=1, return_index=True)
        window, start, doc = window[once], start[once], doc[once]
        found = exact_window.astype(np.int64) * total + exact_start
        shifted = ~np.isin(window.astype(np.int64) * total + start, found)
        for w, s, d in zip(window[shifted].tolist(), start[shifted].tolist(), doc[shifted].tolist(), strict=True):
            base, stop = int(ends[d] - counts[d]), int(counts[d])
            yield d, w, max(0, s - base), min(stop, s - base + int(self.length[w])), False


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``n_words`` (long) and ``matches`` to every document.

    A match names the benchmark item, the words it covers (``start`` inclusive,
    ``end`` exclusive, counted in words of the document) and whether it is an
    exact phrase or a proximity match. An item shorter than ``window`` is one
    window; one without words matches nothing. Null texts have no words. Items
    without an id are skipped, since no match could name them; an id that
    occurs twice stands for both texts. Repeated documents each get their own
    matches. Input columns named like a result column are replaced.
    """
    items = benchmark.select(F.col(quoted(item_id)).cast("string").alias("i"), F.col(quoted(item_text)).alias("t"))
    items = items.where("i IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("t") + F.octet_length("i"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    fields = [T.StructField("n_words", T.LongType()), T.StructField("matches", MATCHES)]
    new = [f.name for f in fields]
    spark = docs.sparkSession
    result = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block)
        windows = spark.sparkContext.broadcast(Windows([tuple(r) for r in own.toLocalIterator()], window))

        def start(windows=windows):
            index = windows.value

            def run(texts):
                split = [words_of(t) for t in texts]
                matches: list[list[dict]] = [[] for _ in split]
                for d, w, a, b, exact in index.search(split):
                    matches[d] += [{"item": i, "start": a, "end": b, "exact": exact} for i in index.items[w]]
                return [len(s) for s in split], matches

            return run

        if result is None:
            through = keep if keep is None or blocks == 1 else list(dict.fromkeys([*keep, text]))
            result = with_text_columns(docs, text, fields, start, through)
        else:
            before = free_name(result, "matches")
            result = with_text_columns(result.withColumnRenamed("matches", before), text, fields, start)
            result = result.withColumn("matches", F.concat(before, "matches")).drop(before)
        if blocks > 1:  # finish this block before the next one is sent out
            path = run_folder(spark, "passages")
            result.write.parquet(path)
            result = spark.read.parquet(path)
            windows.unpersist()
    return result if keep is None else result.select(*map(quoted, other_columns(docs.select(*map(quoted, keep)), new)), *new)


def contamination(passages: DataFrame) -> DataFrame:
    """Summarise the exact matches of :func:`find_passages` per row.

    Adds ``n_hit`` (words inside any match, each counted once), ``items`` (ids
    of the matched items, sorted as strings) and ``contaminated``.
    """
    exact = "filter(matches, m -> m.exact)"
    covered = f"""aggregate(
        array_sort(transform({exact}, m -> struct(m.start AS start, m.end AS end))),
        struct(0L AS n, 0 AS upto),
        (s, m) -> struct(s.n + greatest(0, m.end - greatest(m.start, s.upto)) AS n, greatest(s.upto, m.end) AS upto),
        s -> s.n)"""
    return passages.withColumns(
        {
            "n_hit": F.expr(covered),
            "items": F.expr(f"array_sort(array_distinct(transform({exact}, m -> m.item)))"),
        }
    ).withColumn("contaminated", F.col("n_hit") > 0)
