"""Score texts with a bigram language model held in a log-frequency Bloom filter.

Counts of words, word pairs and contexts are quantised on a logarithmic scale.
An entry of level L is put into the filter L times, once per level, so that
probing level after level until the first miss returns its quantised count:
never too low, and too high only by a false positive. The filter has a fixed
size and is broadcast; workers turn probes into smoothed probabilities.

The filter takes the most frequent entries that fit at its error rate: the
least counts that are admitted follow from the histograms of all counts. Exact
word counts are broadcast for the most frequent words, up to a fixed number.
Nothing else is lost: all other counts are dealt to shelves by their hash, and
what texts need from them is shuffled there and looked up shelf by shelf. Texts
ask in blocks, and a shelf gives one answer to a whole block. So every text is
scored with the counts of the whole corpus, however large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barpanel.config import run_folder
from barpanel.llm.columns import map_texts, quoted, slices

# The filter: 1024 segments of 64 KB, with three probes per level and ten bits for each entry and level.
SEGMENTS = 1 << 10
SEGMENT_BYTES = 1 << 16
SPOT_BITS = 19
PROBES = 3
BUILD_TASKS = 64
BITS_PER_ENTRY = 10
# Counts of one level differ by less than this factor.
BASE = 1.5
# Exact counts are broadcast for so many words at most, the most frequent ones: 16 MB.
COMMON_WORDS = 1 << 20
# Counts that are not broadcast: shelves at least, and about how many counts more make another.
LEAST_SHELVES = 64
SHELF = 1 << 22
# Texts that ask the shelves together, and entries that they ask for: a block is closed when it has so many.
BLOCK_TEXTS = 1 << 16
BLOCK_ENTRIES = 1 << 19
# Weight of the unigram estimate in the bigram estimate, in counts.
PRIOR = 2000.0

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
WORD, PAIR = 0, 1
# Bytes by which a shelf tells its entries apart, and bytes of a count: exact for words, its level for pairs.
_KEY_BYTES, _COUNT_BYTES = (8, 5), (8, 1)
# Rows are texts with their place in a block, or packed counts, questions and answers.
_ROW = {
    "shelf": pa.int32(), "kind": pa.int32(), "question": pa.bool_(), "block": pa.int64(), "data": pa.binary(), "place": pa.int32(),
    "n_tokens": pa.int64(), "n_known": pa.int64(), "logs": pa.float64(), "score": pa.float64(),
}
_ROW_SCHEMA = (
    "shelf int, kind int, question boolean, block long, data binary, place int, n_tokens long, n_known long, logs double, score double"
)

# Lower-cases A-Z and turns all white space into blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b" \t\n\v\f\r" else b for b in range(256))
# Text that is hashed at a time; only longer words make it more.
_WINDOW = 1 << 18
# Entries that are looked up at a time.
_RUN = 1 << 14
_END = np.uint64(0x5851F42D4C957F2D)
# A word's hash is the polynomial of its bytes' random codes, from prefix sums over the text.
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_POINT = 0x2545F4914F6CDD1D


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's point and of its inverse, modulo 2^64."""
    powers = [np.full(n, p, np.uint64) for p in (_POINT, pow(_POINT, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
    return tuple(np.multiply.accumulate(p) for p in powers)


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a folded text start, and their hashes."""
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(codes == 32, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << len(text).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[codes] * powers[: len(codes)])])
    return starts, _mixed((sums[ends] - sums[starts]) * inverse[starts])


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by an end token, and tokens per text."""
    joined = b" ".join(t or b"" for t in texts).translate(_FOLD)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(joined):
        stop = joined.find(b" ", at + _WINDOW)
        stop = len(joined) if stop < 0 else stop
        found, made = _words(joined[at:stop])
        starts.append(found + at)
        hashes.append(made)
        at = stop
    starts, hashes = np.concatenate(starts), np.concatenate(hashes)
    begins = np.cumsum([0, *(len(t or b"") + 1 for t in texts[:-1])])
    text = np.searchsorted(begins, starts, side="right") - 1
    tokens = np.full(len(hashes) + len(texts), _END)
    tokens[np.arange(len(hashes)) + text] = hashes
    return tokens, np.bincount(text, minlength=len(texts)) + 1


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Context in the high and word in the low half; a text's first word follows an end token."""
    before = np.concatenate([[_END], tokens[:-1]])
    return before >> np.uint64(32) << np.uint64(32) | tokens >> np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[1]
    x = (x ^ (x >> np.uint64(29))) * _MIX[2]
    return x ^ (x >> np.uint64(32))


def _spots(entries: np.ndarray, level: np.ndarray, probe: int) -> np.ndarray:
    """Bit positions inside an entry's segment: one stride apart for each level and probe."""
    step = (level * PROBES + probe).astype(np.uint64)
    return ((entries + step * (entries << np.uint64(20) | np.uint64(1))) >> np.uint64(64 - SPOT_BITS)).astype(np.int64)


def _entries(kind: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return _mixed(keys + (kind + 1).astype(np.uint64) * _MIX[3])


def lookup(bits: np.ndarray, kind: int, keys: np.ndarray) -> np.ndarray:
    """Counts of entries as the filter remembers them: the middle of their level, 0 if absent."""
    return _middle(_held_levels(bits, kind, keys))


def _held_levels(bits: np.ndarray, kind: int, keys: np.ndarray) -> np.ndarray:
    segment = ((keys ^ keys >> np.uint64(32)) & np.uint64(SEGMENTS - 1)).astype(np.uint16)
    levels = np.zeros(len(keys), np.int64)
    # Segment by segment and in short runs, so that what is probed stays in the processor's cache.
    order = np.argsort(segment, kind="stable")
    for i in range(0, len(keys), _RUN):
        place, level = order[i : i + _RUN], np.zeros(1, np.int64)
        entries, base = _entries(np.full(1, kind), keys[place]), segment[place].astype(np.int64) * SEGMENT_BYTES
        while len(place):
            level += 1
            for probe in range(PROBES):
                at = _spots(entries, level, probe)
                held = np.flatnonzero(bits[base + (at >> 3)] >> (at & 7).astype(np.uint8) & 1)
                entries, base, place = entries[held], base[held], place[held]
            levels[place] = level
    return levels


def _middle(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > 1, BASE ** (levels - 1.0) * (1 + BASE) / 2, levels)


def _level(n: Column) -> Column:
    return (F.floor(F.log(BASE, n) + 1e-9) + 1).cast("bigint")


def _levels(n: np.ndarray) -> np.ndarray:
    return (np.log(np.maximum(n, 1)) / math.log(BASE) + 1e-9).astype(np.int64) + (n > 0)


def _pack(columns: list[np.ndarray], widths: tuple[int, ...]) -> bytes:
    """The low bytes of integers, all first bytes first, so that what they share compresses well."""
    planes = (c.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :w].T for c, w in zip(columns, widths, strict=True))
    return b"".join(p.tobytes() for p in planes)


def _unpack(data: bytes | pa.Buffer, widths: tuple[int, ...]) -> list[np.ndarray]:
    planes, columns = np.frombuffer(data, np.uint8).reshape(sum(widths), -1), []
    for w in widths:
        column = np.zeros((planes.shape[1], 1 if w == 1 else 8), np.uint8)
        column[:, :w], planes = planes[:w].T, planes[w:]
        columns.append(column.view(np.uint8 if w == 1 else np.uint64).ravel())
    return columns


def _shelved(
    kind: int, keys: np.ndarray, shelves: int, columns: list[np.ndarray], widths: tuple[int, ...]
) -> Iterator[tuple[int, int, bytes]]:
    """Entries and their columns as one packed piece for each shelf: shelf, kind and bytes."""
    entries = _entries(np.full(1, kind), keys)
    shelf = (entries >> np.uint64(40)) % np.uint64(shelves)
    order = np.argsort(shelf.astype(np.uint16 if shelves < 1 << 16 else np.uint64), kind="stable")
    shelf, columns = shelf[order], [c[order] for c in (entries, *columns)]
    cuts = np.flatnonzero(np.diff(shelf, prepend=np.uint64(shelves), append=np.uint64(shelves)))
    for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        yield int(shelf[start]), kind, _pack([c[start:stop] for c in columns], (_KEY_BYTES[kind], *widths))


@dataclass
class LanguageModel:
    """Broadcast parts of a fitted model, and where its exact word counts are stored."""

    filter: Broadcast
    common: Broadcast
    counts_path: str
    n_tokens: int
    n_distinct: int
    # Least levels of the words and pairs in the filter, and of the words with a broadcast count.
    least_word: int
    least_pair: int
    least_common: int
    shelves: int


def fit(texts: DataFrame, text: str = "text", filter_bytes: int = SEGMENTS * SEGMENT_BYTES) -> LanguageModel:
    """Count all words and word pairs of ``texts`` and build the filter.

    A-Z is lower-cased, words are separated by ASCII white space, and every
    text, null and empty ones too, ends with one more token. ``filter_bytes``
    bounds what is admitted, at most the 64 MB that are broadcast.
    """
    spark = texts.sparkSession

    def start():
        def run(chunk):
            tokens, _ = _tokens(chunk)
            words, n_words = np.unique(tokens, return_counts=True)
            pairs, n_pairs = np.unique(_pairs(tokens), return_counts=True)
            kinds = np.repeat(np.array([WORD, PAIR], np.int32), [len(words), len(pairs)])
            keys, n = np.concatenate([words, pairs]).view(np.int64), np.concatenate([n_words, n_pairs])
            return pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(keys), pa.array(n)], names=["kind", "key", "n"])

        return run

    rows = map_texts(texts, text, start, "kind int, key bigint, n bigint")
    path = run_folder(spark, "ngram-counts")
    # A chunk gives each entry once, so merging again before the shuffle would cost more than it saves.
    counts = rows.repartition("kind", "key").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts.write.parquet(path)

    words, pairs = _counts(spark, path, WORD), _counts(spark, path, PAIR)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    of_words, of_pairs = _sizes(words), _sizes(pairs)
    least_common = _least(of_words, COMMON_WORDS, lambda level: 1)[0]
    room = min(filter_bytes, SEGMENTS * SEGMENT_BYTES) * 8 // BITS_PER_ENTRY
    others = {level: n for level, n in of_words.items() if level < least_common}
    least_word, used = _least(others, room // 2)
    # No pair is more frequent than its word, so a pair in the filter has its word there too.
    least_pair = max(_least(of_pairs, room - used)[0], min(least_word, least_common))
    level = _level(F.col("n"))
    kept = words.where((level >= least_word) & (level < least_common)), pairs.where(level >= least_pair)
    first, second = (t.select(F.lit(k).alias("kind"), "key", level.alias("level")) for k, t in enumerate(kept))
    bits = _build(first.union(second))

    common = words.where(level >= least_common).toArrow()
    keys = common.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    send = spark.sparkContext.broadcast
    left = sum(others.values()) + sum(n for level, n in of_pairs.items() if level < least_pair)
    return LanguageModel(
        send(bits), send((keys[order], common.column("n").to_numpy()[order])), path, total, distinct,
        least_word, least_pair, least_common, LEAST_SHELVES + left // SHELF if left else 0,
    )


def _counts(spark: SparkSession, path: str, kind: int) -> DataFrame:
    """Stored counts of one kind; none if the corpus was empty."""
    stored = spark.read.schema("key bigint, n bigint, kind int").parquet(path)
    return stored.where(F.col("kind") == kind).select("key", "n")


def _sizes(counts: DataFrame) -> dict[int, int]:
    """How many counts there are of each level."""
    return dict(counts.groupBy(_level(F.col("n"))).count().collect())


def _least(sizes: dict[int, int], budget: int, cost: Callable[[int], int] = int) -> tuple[int, int]:
    """Least level that is admitted if it and all above are to fit the budget, and what they use of it."""
    used, least = 0, max(sizes, default=0) + 1
    for level in sorted(sizes, reverse=True):
        if used + cost(level) * sizes[level] > budget:
            break
        used, least = used + cost(level) * sizes[level], level
    return least, used


def _build(entries: DataFrame) -> np.ndarray:
    """Fill the filter on the executors, each segment in one task, and join the segments here."""

    def fill(batches):
        # Only the pages of segments that this task holds are ever touched.
        flags, own = np.zeros(SEGMENTS << SPOT_BITS, np.uint8), np.zeros(SEGMENTS, bool)
        for batch in batches:
            segment, kind, key, levels = (batch.column(i).to_numpy() for i in range(4))
            own[segment] = True
            entries = np.repeat(_entries(kind, key.view(np.uint64)), levels)
            base = np.repeat(segment.astype(np.int64) << SPOT_BITS, levels)
            level = np.arange(len(entries)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
            for probe in range(PROBES):
                flags[base + _spots(entries, level, probe)] = 1
        for segment in np.flatnonzero(own).tolist():
            bits = np.packbits(flags[segment << SPOT_BITS : (segment + 1) << SPOT_BITS], bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [bits]})

    segment = F.expr(f"cast((key ^ shiftrightunsigned(key, 32)) & {SEGMENTS - 1} AS int)")
    placed = entries.select(segment.alias("segment"), "kind", "key", "level").repartition(BUILD_TASKS, "segment")
    bits = np.zeros(SEGMENTS * SEGMENT_BYTES, np.uint8)
    filled = placed.mapInArrow(fill, "segment int, bits binary").toArrow()
    for segment, own in zip(filled.column("segment").to_pylist(), filled.column("bits"), strict=True):
        bits[segment * SEGMENT_BYTES : (segment + 1) * SEGMENT_BYTES] = np.frombuffer(own.as_buffer(), np.uint8)
    return bits


def _left_out(spark: SparkSession, model: LanguageModel) -> DataFrame:
    """All counts that are not broadcast, packed by shelf; pairs come with the level of a word that the filter lacks."""
    level, shelves = _level(F.col("n")), model.shelves
    words = _counts(spark, model.counts_path, WORD).where(level < model.least_common)
    pairs = _counts(spark, model.counts_path, PAIR).where(level < model.least_pair)
    pairs = pairs.select(F.lit(PAIR).alias("kind"), "key", level.alias("n"), F.lit(0).cast("bigint").alias("word"))
    if min(model.least_word, model.least_common) > 1:
        rare = words.where(level < model.least_word).groupBy(F.expr("shiftrightunsigned(key, 32)").alias("low"))
        rare = rare.agg(_level(F.sum("n")).alias("word"))
        pairs = pairs.drop("word").withColumn("low", F.expr("key & 4294967295")).join(rare, "low", "left")
        pairs = pairs.select("kind", "key", "n", F.coalesce("word", F.lit(0)).alias("word"))
    words = words.select(F.lit(WORD).alias("kind"), "key", "n", F.lit(0).cast("bigint").alias("word"))

    def pack(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= SHELF // 4:
                yield pieces(held)
                held, size = [], 0
        if held:
            yield pieces(held)

    def pieces(batches):
        kinds, keys, n, word = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
        made = []
        for kind in (WORD, PAIR):
            own = np.flatnonzero(kinds == kind)
            made += _shelved(kind, keys[own].view(np.uint64), shelves, [n[own], word[own]], (_COUNT_BYTES[kind], 1))
        shelf, kind, data = zip(*made, strict=True) if made else ((), (), ())
        columns = [pa.array(shelf, pa.int32()), pa.array(kind, pa.int32()), pa.array(data, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["shelf", "kind", "data"])

    return words.union(pairs).mapInArrow(pack, "shelf int, kind int, data binary")


def _rows(ids: pa.DataType | pa.Array, n: int, **columns: np.ndarray | tuple) -> pa.RecordBatch:
    """``n`` rows with the given ids, or null ids of the given type; other columns are null where not given."""
    made = [pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in _ROW.items()]
    made.append(ids if isinstance(ids, pa.Array) else pa.nulls(n, ids))
    return pa.RecordBatch.from_arrays(made, names=[*_ROW, "id"])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns each question into the counts found for it; rows come by shelf and kind, counts before questions."""

    def found(kind: int, counts: list[np.ndarray], data: pa.Buffer) -> bytes:
        keys, known, words = counts
        asked, text, word = _unpack(data, (_KEY_BYTES[kind], 4, 1))
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == asked)
        text, at, word = text[hit], at[hit], word[hit]
        return _pack([text, known[at], np.where(word > 0, word, words[at])], (4, _COUNT_BYTES[kind], 1))

    now, pieces, counts = None, [], None
    for batch in batches:
        is_text = pc.is_null(batch.column("data"))
        yield batch.filter(is_text)
        id_type, data = batch.schema.field("id").type, batch.column("data")
        packed = np.flatnonzero(~is_text.to_numpy(zero_copy_only=False))
        shelves, kinds, questions, blocks = (batch.column(c).take(packed).to_pylist() for c in ("shelf", "kind", "question", "block"))
        # Packed data is read in place, as a batch may hold much of it.
        for i, shelf, kind, question, block in zip(packed.tolist(), shelves, kinds, questions, blocks, strict=True):
            if now != (shelf, kind):
                now, pieces, counts = (shelf, kind), [], None
            if not question:
                pieces.append(_unpack(data[i].as_buffer(), (_KEY_BYTES[kind], _COUNT_BYTES[kind], 1)))
            elif pieces:
                if counts is None:
                    joined = [np.concatenate(c) for c in zip(*pieces, strict=True)]
                    order = np.argsort(joined[0])
                    counts, pieces = [c[order] for c in joined], [()]
                yield _rows(id_type, 1, kind=(kind,), block=(block,), data=(found(kind, counts, data[i].as_buffer()),))


def _add_answers(size: int) -> Callable[[pa.Table], pa.Table]:
    """Adds to the texts of a block what they gain from the counts that the shelves found."""

    def run(block: pa.Table) -> pa.Table:
        is_text = pc.is_null(block.column("data"))
        texts, answers = block.filter(is_text), block.filter(pc.invert(is_text))
        place = texts.column("place").to_numpy()
        known, logs, score = (texts.column(c).to_numpy().copy() for c in ("n_known", "logs", "score"))
        middle = _middle(np.arange(256))
        for kind, data in zip(answers.column("kind").to_pylist(), answers.column("data"), strict=True):
            text, n, word = _unpack(data.as_buffer(), (4, _COUNT_BYTES[kind], 1))
            text, word = text.astype(np.int64), middle[word]
            sums = lambda x: np.bincount(text, x, len(place))[place]
            if kind == WORD:
                true = middle[_levels(n)]
                gain = np.log10((true + 1) / (word + 1)) - np.log10((true + PRIOR) / (word + PRIOR))
                known += sums(None)
                logs += sums(np.log10(n + 1.0))
            else:
                gain = np.log10(1 + middle[n] * size / (PRIOR * (word + 1)))
            score += sums(gain)
        columns = [texts.column("id"), texts.column("n_tokens"), known, logs, score]
        return pa.table(columns, names=["id", "n_tokens", "n_known", "logs", "score"])

    return run


def score(docs: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row with its id and two log10 probabilities of its text.

    ``score`` is the model's; ``unigram_score`` adds up add-one smoothed
    unigram probabilities from exact counts. ``n_tokens`` counts tokens, the
    end included, and ``n_known`` those that the model has seen. Null and empty
    texts consist of the end token. Repeated rows are scored each.
    """
    bits, common, shelves = model.filter, model.common, model.shelves
    size, ask_words, ask_pairs = model.n_tokens + model.n_distinct + 1, model.least_common > 1, model.least_pair > 1

    def run(batches):
        keys, counts = common.value
        table, logs, levels = bits.value, np.log10(counts + 1.0), _levels(counts)

        def measure(chunk):
            """Columns of the texts, and what they ask for: entries, texts and levels of the words, for each kind."""
            tokens, sizes = _tokens(chunk)
            doc = np.repeat(np.arange(len(chunk)), sizes)
            sums = lambda x: np.bincount(doc, x, len(chunk))
            found, of = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
            held = keys[at] == found if len(keys) else np.zeros(len(found), bool)
            exact, level = np.zeros(len(found)), np.zeros(len(found), np.int64)
            exact[held], level[held] = logs[at[held]], levels[at[held]]
            level[~held] = _held_levels(table, WORD, found[~held])

            n = _middle(level)
            pairs, which = np.unique(_pairs(tokens), return_inverse=True)
            before = np.concatenate([[np.searchsorted(found, _END)], of[:-1]])
            n_pairs = lookup(table, PAIR, pairs)[which]
            chance = (n_pairs + PRIOR * ((n + 1) / size)[of]) / (n[before] + PRIOR)

            asked = []
            for kind, asks, own in ((WORD, ask_words, ~held[of]), (PAIR, ask_pairs, n_pairs == 0)):
                own = np.flatnonzero(own & bool(asks and shelves))
                entries = tokens[own] if kind == WORD else pairs[which[own]]
                asked.append((entries, doc[own].astype(np.uint32), level[of[own]].astype(np.uint8)))
            known = sums(held[of]).astype(np.int64)
            return {"n_tokens": sizes, "n_known": known, "logs": sums(exact[of]), "score": sums(np.log10(chance))}, asked

        def ask():
            made = []
            for kind, pieces in enumerate(zip(*waiting, strict=True)):
                entries, *columns = (np.concatenate(c) for c in zip(*pieces, strict=True))
                made += _shelved(kind, entries, shelves, columns, (4, 1))
            if made:
                shelf, kind, data = zip(*made, strict=True)
                is_question, blocks = np.ones(len(made), bool), np.full(len(made), block)
                yield _rows(ids.type, len(made), shelf=shelf, kind=kind, question=is_question, block=blocks, data=data)

        block, texts, waiting = TaskContext.get().partitionId() << 33, 0, []
        for batch in batches:
            for part in slices(batch, 0):
                ids, n = part.column(1), part.num_rows
                columns, asked = measure(part.column(0).cast(pa.binary()).to_pylist())
                place = np.arange(texts, texts + n)
                # Texts are dealt to the shelves too, so that one shuffle takes both.
                yield _rows(ids, n, shelf=place % max(1, shelves), block=np.full(n, block), place=place, **columns)
                waiting.append([(entries, doc + np.uint32(texts), level) for entries, doc, level in asked])
                texts += n
                if texts >= BLOCK_TEXTS or sum(len(a[0]) for own in waiting for a in own) >= BLOCK_ENTRIES:
                    yield from ask()
                    block, texts, waiting = block + 1, 0, []
        yield from ask()

    own = docs.select(F.col(quoted(text)).cast("string").alias("text"), F.col(quoted(doc_id)).alias("id"))
    rows = T.DataType.fromDDL(_ROW_SCHEMA).add("id", own.schema["id"].dataType)
    scored = own.mapInArrow(run, rows)
    if shelves:
        stored = _left_out(docs.sparkSession, model).withColumn("question", F.lit(False))
        dealt = scored.unionByName(stored, allowMissingColumns=True).repartition("shelf")
        dealt = dealt.sortWithinPartitions("shelf", "kind", "question")
        out = scored.select("id", "n_tokens", "n_known", "logs", "score").schema
        scored = dealt.mapInArrow(_answer, rows).groupBy("block").applyInArrow(_add_answers(size), out)
    return scored.select(
        F.col("id").alias(doc_id), "n_tokens", "n_known",
        (F.col("logs") - F.col("n_tokens") * math.log10(size)).alias("unigram_score"), "score",
    )
