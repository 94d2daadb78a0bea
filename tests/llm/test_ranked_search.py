"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from barpanel.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, queries, top):
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    counts = [b.total() for _, b in bags if b]
    n_docs, n_terms = len(counts), sum(counts)
    df = Counter(t for _, b in bags for t in b)
    asked: dict = {}
    for q, text in queries:
        asked.setdefault(q, set()).update(_terms(text))
    rows = set()
    for q, terms in asked.items():
        scored = []
        for i, bag in bags:
            m = 100 - 50 + 50 * bag.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in terms
                if bag[t]
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        rows |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)}
    return rows


@pytest.mark.parametrize("top", [3, 50])
def test_ranks_equal_scoring_all(spark, texts, top, monkeypatch):
    monkeypatch.setattr(ranked_search, "PILOT_PARTS", 4)
    monkeypatch.setattr(ranked_search, "CHUNK_DOCS", 200)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 5)
    rng = random.Random(top)
    words = [f"w{i}" for i in range(60)] + ["É", "漢字"]
    common = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, common, k=rng.randint(0, 40)))) for i in range(700)]
    docs += [(1000 + i, t) for i, t in enumerate(texts)] + [(2000 + i, docs[5][1]) for i in range(60)]
    docs += [(None, "w1 w2"), docs[7]]
    queries = [(i, ", ".join(rng.choices(words, k=6))) for i in range(12)] + [
        (12, None), (13, "?!"), (None, "w3 w59"), (3, "w50 W51"), (14, docs[5][1]), (15, "the lazy dog"), (16, "unheard-of"),
    ]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    found = ranked_search.search(df, spark.createDataFrame(queries, "item_id long, text string"), top=top)
    assert {tuple(r) for r in found.collect()} == _brute_force(docs, queries, top)


def test_several_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 20)
    docs = [(i, f"alpha beta{i % 3} gamma{i}") for i in range(20)]
    queries = [(f"q{i}", f"beta{i % 3} gamma{i}") for i in range(9)]
    found = ranked_search.search(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string")
    )
    assert {tuple(r) for r in found.collect()} == _brute_force(docs, queries, 50)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
    assert ranked_search.search(docs.selectExpr("doc_id", "'' AS text"), queries).count() == 0
