"""Exact copies against a plain grouping, over several runs. All texts are made up for the tests."""

from __future__ import annotations

import glob
import random

import pytest
from pyspark.sql import functions as F

from barpanel.llm import exact_copies
from barpanel.llm.exact_copies import CopyFinder


def _check(found, rows):
    """``rows``: all (id, text) so far."""
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids)) for i in ids]
    got = found.collect()
    key = lambda t: tuple((x is not None, x) for x in t)
    assert sorted([(r.id, r.keep_id, r.group_size) for r in got], key=key) == sorted(expected, key=key)
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.id == r.keep_id for r in got if r.kept)


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 1))])
def test_copies_across_runs(spark, texts, scratch, digest, monkeypatch):
    """The second digest has 16 values, so most texts collide."""
    source, rng, rows = f"{scratch}/docs", random.Random(1), []
    finder = None
    for run in range(2):
        monkeypatch.setattr(exact_copies, "HOT_PARTS", (10_000, 5)[run])
        monkeypatch.setattr(exact_copies, "BROADCAST_ROWS", (200_000, 0)[run])
        new = [(rng.randint(0, 10**6), t) for t in texts + rng.choices(texts, k=30) + ["hot"] * 40]
        new += [new[3], (None, "hot"), (None, f"only {run}")]
        df = spark.createDataFrame([(*r, "x") for r in new], "doc_id long, text string, digest string")
        df.repartition(3).write.mode("append").parquet(source)
        rows += new
        finder = finder or CopyFinder(spark, source, f"{scratch}/state", digest=digest)
        finder.update()
        _check(finder.copies(), rows)
    finder.update()  # nothing new
    _check(finder.copies(), rows)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/docs")
    finder = CopyFinder(spark, f"{scratch}/docs", f"{scratch}/state")
    finder.update()
    assert finder.copies().count() == 0


def test_single_file(spark, scratch):
    spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/docs")
    (file,) = glob.glob(f"{scratch}/docs/part-*")
    finder = CopyFinder(spark, file, f"{scratch}/state")
    finder.update()
    _check(finder.copies(), [(1, "a"), (2, "a")])
