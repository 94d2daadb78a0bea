"""Exact best matches of many queries among all documents, by posting lists in geometric blocks.

A document's score is a sum over the query's terms, each weighted by rarity and
damped by its frequency and the document's length (see :func:`search`). First,
every document becomes a short vector over the terms of the queries; vectors are
stored once, and all later steps read them instead of texts. Then each task
indexes the vectors it holds: the posting list of a term is clustered by document
similarity (nearest of several documents of the list, by random projections), and
each cluster is a block with a summary, the greatest contribution of every term
in any of its documents. The summed summary of a query's terms bounds the score
of every document in the block, so a block is skipped only if the bound proves
that none of them can rank. Terms that cannot lift a document into the ranks on
their own need no list.

The bound to beat comes from ranking one part in ``PILOT_PARTS`` of the documents
first: the last rank among them can only rise. It decides how much work is saved
and how few rows are sorted in the end, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barpanel.config import run_folder
from barpanel.llm.columns import quoted, with_text_columns
from barpanel.llm.decontamination import words_of

TOP = 50
# Length normalisation in percent.
LENGTH_PERCENT = 50
# Query text that is searched for at a time.
BLOCK_BYTES = 4 << 20
PILOT_PARTS = 64
# Documents that a task indexes at a time, and those of a posting list that share a block on average.
CHUNK_DOCS = 4096
BLOCK_DOCS = 32
PROJECTIONS = 32


def search(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    top: int = TOP,
) -> DataFrame:
    """Each query's ``top`` best documents: the query's id, ``rank`` (from 1), ``doc_id`` and ``score`` (both long).

    Terms are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII
    characters. With N documents that have terms, L terms in all, n in this
    document, and a term that df documents hold and this one tf times, the score
    sums ``floor(1000 ln((2N+2)/(2df+1))) * (10^9 tf div (1000 tf + 20 m))`` over
    the query's distinct terms, where ``m = 50 + (50 n N) div L``. Equal scores
    rank by document id; documents without a common term don't rank.

    Null texts have no terms. Rows without a document id count in the statistics
    but can't rank; repeated ids rank once a row. Rows with the same query id,
    null included, are one query. Empty tables give no rows.
    """
    spark = docs.sparkSession
    items = queries.select(F.col(quoted(query_id)).alias("i"), F.col(quoted(query_text)).cast("string").alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField(query_id, items.schema[0].dataType)])
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("i"), F.lit(blocks)) == block)
        batch = Queries([tuple(r) for r in own.toLocalIterator()])
        ranked = _search_block(docs.select(F.col(quoted(doc_id)).cast("long").alias("doc_id"), F.col(quoted(text)).alias("text")), batch, top)
        names = spark.createDataFrame(list(enumerate(batch.names)), schema)
        ranked = ranked.join(F.broadcast(names), "query").select(F.col(quoted(query_id)), "rank", "doc_id", "score")
        if blocks > 1:  # finish this block before the next one's terms are sent out
            path = run_folder(spark, "ranked")
            ranked.write.parquet(path)
            ranked = spark.read.parquet(path)
        found.append(ranked)
    result = found[0]
    for ranked in found[1:]:
        result = result.unionByName(ranked)
    return result


class Queries:
    """The distinct terms of some queries, numbered from 1."""

    def __init__(self, rows: list[tuple]):
        self.ids: dict[bytes, int] = {}
        terms: dict[object, set[int]] = {}
        for name, text in rows:
            own = terms.setdefault(name, set())
            own.update(self.ids.setdefault(w, len(self.ids) + 1) for w in words_of((text or "").encode()))
        self.names = list(terms)
        self.terms = [np.array(sorted(t), np.int64) for t in terms.values()]


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark = docs.sparkSession
    path = run_folder(spark, "term-vectors")
    _vectors(docs, queries).write.parquet(path)
    vectors = spark.read.parquet(path)
    n_docs, n_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(queries.ids) + 1, np.int64)
    for term, df in held.toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    vectors = vectors.where("doc_id IS NOT NULL AND size(terms) > 0")
    at_least = np.zeros(len(queries.names), np.int64)
    pilot = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(PILOT_PARTS)) == 0)
    scores = _best(pilot, queries, weights, n_docs, n_terms, at_least, top).where(F.col("rank") == top)
    for query, score in scores.select("query", "score").toLocalIterator():
        at_least[query] = score
    return _best(vectors, queries, weights, n_docs, n_terms, at_least, top)


def _vectors(docs: DataFrame, queries: Queries) -> DataFrame:
    """``n``, the number of terms of each document, and the queries' terms in it with their frequencies."""
    ids = docs.sparkSession.sparkContext.broadcast(queries.ids)
    numbers = T.ArrayType(T.IntegerType())
    fields = [T.StructField("n", T.LongType()), T.StructField("terms", numbers), T.StructField("times", numbers)]

    def start():
        get, base = ids.value.get, len(ids.value) + 1

        def run(texts):
            split = [words_of(t) for t in texts]
            n = np.array([len(s) for s in split], np.int64)
            terms = np.fromiter((get(w, 0) for s in split for w in s), np.int64, int(n.sum()))
            keys, times = np.unique((np.repeat(np.arange(len(n)), n) * base + terms)[terms > 0], return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(n) + 1) * base).astype(np.int32)
            return pa.array(n), *(
                pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (keys % base, times)
            )

        return run

    return with_text_columns(docs, "text", fields, start, ["doc_id"])


def _best(vectors, queries, weights, n_docs, n_terms, at_least, top) -> DataFrame:
    """The ``top`` documents of each query that reach ``at_least``: ``query, doc_id, score, rank``."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries.terms, weights, at_least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, bounds = shared.value
        ranks = [Ranks(int(b), top) for b in bounds]
        for batch in batches:
            for i in range(0, batch.num_rows, CHUNK_DOCS):
                part = Chunk(batch.slice(i, CHUNK_DOCS), weight, n_docs, n_terms)
                for own, rank in zip(terms, ranks, strict=True):
                    rank.add(*part.candidates(own, rank.bound))
        for query, rank in enumerate(ranks):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rank.docs), query, np.int32)), pa.array(rank.docs), pa.array(rank.scores)],
                ["query", "doc_id", "score"],
            )

    found = vectors.mapInArrow(run, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


class Ranks:
    """The best documents of one query so far, and the least score that may still rank."""

    def __init__(self, bound: int, top: int):
        self.bound, self.top = bound, top
        self.docs = self.scores = np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= max(self.bound, 1)
        docs, scores = np.concatenate([self.docs, docs[good]]), np.concatenate([self.scores, scores[good]])
        best = np.lexsort((docs, -scores))[: self.top]
        self.docs, self.scores = docs[best], scores[best]
        if len(best) == self.top:
            self.bound = max(self.bound, int(self.scores[-1]))


class Chunk:
    """Some documents' vectors, and the posting lists of their terms in blocks."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        doc_id, n, terms, times = (batch.column(batch.schema.get_field_index(c)) for c in ("doc_id", "n", "terms", "times"))
        self.ids = doc_id.to_numpy(zero_copy_only=False)
        self.sizes = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.terms = terms.flatten().to_numpy().astype(np.int64)
        tf = times.flatten().to_numpy().astype(np.int64)
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n.to_numpy() * n_docs // n_terms
        doc = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.parts = weights[self.terms] * (10**9 * tf // (1000 * tf + 20 * length[doc]))

        order = np.argsort(self.terms, kind="stable")
        self.postings = doc[order]
        self.list_sizes = np.bincount(self.terms, minlength=len(weights))
        self.list_begins = np.cumsum(self.list_sizes) - self.list_sizes
        self.greatest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.greatest, self.terms, self.parts)
        self.asked = np.zeros(len(weights), bool)
        self.blocks: dict[int, tuple[np.ndarray, ...]] = {}
        self.projected: np.ndarray | None = None

    def postings_of(self, term: int) -> np.ndarray:
        return self.postings[self.list_begins[term] : self.list_begins[term] + self.list_sizes[term]]

    def candidates(self, query: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents, among them all that reach ``bound``."""
        query = query[self.list_sizes[query] > 0]
        query = query[np.argsort(self.greatest[query])]
        # Without any of the remaining terms, a document stays below the bound.
        query_lists = query[np.cumsum(self.greatest[query]) >= bound]
        if not len(query_lists):
            return self.ids[:0], self.parts[:0]
        self.asked[query] = True
        lists = [self.postings_of(t) if bound <= 0 else self._unskipped(t, bound) for t in query_lists.tolist()]
        docs = np.unique(np.concatenate(lists))
        scores = self._summed(self.terms, self.parts, self.begins[docs], self.sizes[docs])
        self.asked[query] = False
        return self.ids[docs], scores

    def _summed(self, terms, parts, begins, sizes) -> np.ndarray:
        """Sums over stretches of ``parts``, of the terms asked for only."""
        at = _stretches(begins, sizes)
        of = np.repeat(np.arange(len(sizes)), sizes)
        hit = self.asked[terms[at]]
        sums = np.zeros(len(sizes), np.int64)
        np.add.at(sums, of[hit], parts[at[hit]])
        return sums

    def _unskipped(self, term: int, bound: int) -> np.ndarray:
        """Documents of the term's blocks, without the blocks whose summary stays below the bound."""
        if term not in self.blocks:
            self.blocks[term] = self._blocks(self.postings_of(term))
        docs, block, terms, parts, begins, sizes = self.blocks[term]
        good = self._summed(terms, parts, begins, sizes) >= bound
        return docs[good[block]]

    def _blocks(self, docs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Documents and their blocks; then the summaries: terms, greatest parts, and where each block's begin."""
        near = self._projections()
        centres = docs[:: BLOCK_DOCS]
        block = np.argmax(near[docs] @ near[centres].T, axis=1)
        at = _stretches(self.begins[docs], self.sizes[docs])
        base = len(self.asked)
        keys = np.repeat(block, self.sizes[docs]) * base + self.terms[at]
        order = np.argsort(keys, kind="stable")
        keys, parts = keys[order], self.parts[at[order]]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, parts = keys[first], np.maximum.reduceat(parts, first)
        begins = np.searchsorted(keys, np.arange(len(centres) + 1) * base)
        return docs, block, keys % base, parts, begins[:-1], np.diff(begins)

    def _projections(self) -> np.ndarray:
        """Unit vectors whose products are near the cosines of the documents' vectors."""
        if self.projected is None:
            signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (len(self.asked), PROJECTIONS))
            sums = np.add.reduceat(signs[self.terms] * self.parts[:, None].astype(np.float32), self.begins, axis=0)
            self.projected = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        return self.projected


def _stretches(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several stretches, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
