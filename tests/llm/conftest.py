"""Rows built for the corpus tests. All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import pytest

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river bank"


@pytest.fixture(scope="session")
def texts():
    """Ordinary and odd texts: null, empty, blanks only, one word, repeats, ties and a very long one."""
    return [
        None, "", " \n\t ", "word", PROSE, PROSE, PROSE.upper() + "!", (PROSE + "\n") * 3, "é 漢字 😀 a b\x1c\x85c  d\n e",
        "a" * 3000, "x1 " * 4000, "mail joe.b@mail.example.com or +1 (293) 555-9179, host 10.1.2.3, card 4111 1111 1111 1111",
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """One row per text, with a repeated row, a missing id and columns named like results."""
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 7, "old") for i, t in enumerate(texts)]
    rows += [rows[4], (None, "no id here", None, "s1", None, "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, score string")
