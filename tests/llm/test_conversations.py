"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from barpanel.llm import conversations as cv

SOUND = re.compile(r"(s?(ua)+)?")


def _all_edits(codes: str):
    """(cost, initials) of every edit sequence with at most one insertion between turns that gives a sound conversation."""
    choices = []
    for code in codes:
        own, truncated = {"+": "-"}.get(code, code.lower()), code.isupper() or code == "+"
        options = [("D", 3, "")]
        if code != "x":
            options += [("K", truncated, own), ("R", 2 + truncated, "u"), ("R", 2 + truncated, "a")]
        choices.append(options)
    inserts = [("", 0, ""), ("I", 2, "u"), ("I", 2, "a")]
    slots = [inserts]
    for options in choices:
        slots += [options, inserts]
    for picked in itertools.product(*slots):
        if SOUND.fullmatch("".join(p[2] for p in picked)):
            yield int(sum(p[1] for p in picked)), "".join(p[0] for p in picked)


def test_edits_equal_the_best_of_all():
    for n in range(5):
        for codes in itertools.product("suaxU-+", repeat=n) if n < 4 else random.Random(5).sample(
            list(itertools.product("suaxSUA-+", repeat=4)), 60
        ):
            assert cv.cheapest_edits("".join(codes)) == min(_all_edits("".join(codes))), codes


def test_colliding_hashes_change_nothing(monkeypatch):
    rng = random.Random(3)
    samples = ["".join(rng.choices("suax-UA", k=rng.randint(5, 200))) for _ in range(40)]
    expected = [cv.cheapest_edits(s) for s in samples]
    monkeypatch.setattr(cv, "HASH_MODULUS", 3)
    assert [cv.cheapest_edits(s) for s in samples] == expected


def test_audit_and_repaired_turns(spark, monkeypatch):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 5, "user", "Why"), (2, 7, "user", "Why"), (2, 8, "assistant", " \n"), (2, None, "assistant", "Because!"),
        (3, None, None, None), (None, 1, "tool", "x."), (4, 0, "user", "é" * 100_000 + "."), (4, 1, "assistant", "Long."),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumnRenamed("text", "Text")
    df = df.selectExpr("*", "7 AS cost", "'old' AS audit")
    found = {r.conv_id: r for r in cv.audit(df, text="Text").collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    # Turn by turn: an early answer, a question without its mark, the same again, a blank answer.
    assert found[2][1:6] == (1, 1, 1, 1, 1)
    assert (found[2].cost, found[2].audit) == min(_all_edits("aUxx"))
    assert found[3][1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    repaired = cv.repair(df, text="Text").orderBy("conv_id", "place").collect()
    for conv_id in found:
        text = "\n".join(f"{r.role}:{r.text}" for r in repaired if r.conv_id == conv_id)
        assert hashlib.sha256(text.encode()).hexdigest() == found[conv_id].repaired_sha256
    assert cv.audit(df.limit(0), text="Text").count() == 0


def test_long_conversations_wait_in_a_file(monkeypatch):
    def filled():
        c = cv.Conversation(1)
        for i in range(300):
            c.add(i, "assistant" if i % 2 else "user", f"Turn {i}.")
        return c

    expected = filled().audit()
    monkeypatch.setattr(cv, "HELD_CHARS", 50)
    spilled = filled()
    assert spilled.file and spilled.audit() == expected and expected[7] == "K" * 300
