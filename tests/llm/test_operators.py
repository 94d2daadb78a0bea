"""Each corpus operator against a plain version of its definition, on ordinary and odd rows."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from barpanel.llm import (
    byte_bpe,
    decontamination,
    language_model,
    line_dedup,
    page_text,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    word_pieces,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_token_ids_equal_the_reference_encoder_and_decode_to_the_text(docs, ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    plain = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode(docs, ranks_path, decode=True).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and row.n_tokens == len(row.ids) // 4


def test_perfect_hash_fills_every_slot():
    keys = {str(i).encode(): i for i in range(5000)}
    table = byte_bpe.PerfectHash(keys)
    assert None not in table.keys and len(table.keys) == len(keys)
    assert all(table.get(k) == v for k, v in keys.items()) and table.get(b"none") == -1


def test_piece_counts_equal_greedy_cutting(docs, ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    longest = max(map(len, ranks))

    def cut(word):
        n = 0
        while word:
            word = word[max(k for k in range(1, min(len(word), longest) + 1) if word[:k] in ranks) :]
            n += 1
        return n

    rows = word_pieces.count_tokens(docs, ranks).collect()
    for row in rows:
        words = (row.text or "").encode().split()
        assert (row.n_words, row.n_tokens) == (len(words), sum(cut(b" " + w) for w in words))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "two words"]
    for _ in range(25):
        base = rnd.choices(vocabulary, k=300)
        texts.append(" ".join(base))
        for _ in range(4):
            changed = list(base)
            changed[rnd.randrange(300)] = "new"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([*enumerate(texts), (3, "two words")], "doc_id int, text string")
    rows = simhash.near_duplicates(docs).collect()
    prints = [simhash.fingerprint(t.encode() if t else None) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert len(set(group)) < len(texts)


def test_one_row_of_each_component_stays_with_repeated_and_missing_ids(spark):
    copy, other, nameless = ("first text of its own kind", "quite another thing to read", "words that nobody put an id on")
    rows = [(5, copy), (3, copy), (3, copy), (None, copy), (7, other), (None, nameless), (None, nameless)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    left = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(3, copy), (7, other), (None, nameless)], key=str)


@pytest.mark.parametrize("bits", range(8))
def test_linked_fingerprints_share_an_index_key(bits):
    rnd = random.Random(bits)
    for _ in range(300):
        flipped = sum(1 << b for b in rnd.sample(range(64), bits))
        assert any(not flipped & mask for mask in simhash.key_masks(bits))


def test_unigram_scores_are_exact_and_the_model_beats_them(spark, docs, texts):
    model = language_model.fit(docs)
    counts = collections.Counter()
    for row in docs.collect():
        counts.update([*(row.text or "").encode().lower().split(), b"\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.n_tokens, model.n_distinct) == (total, distinct)
    fresh = spark.createDataFrame([(1, "the quick unseen fox"), (2, None)], "doc_id int, text string")
    for row in language_model.score(fresh, model).collect():
        tokens = [b"the", b"quick", b"unseen", b"fox", b"\n"] if row.doc_id == 1 else [b"\n"]
        expected = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert row.unigram_score == pytest.approx(expected) and row.n_tokens == len(tokens)
        assert row.n_known == sum(t in counts for t in tokens) and row.score < 0


def test_scores_equal_a_plain_bigram_model(spark):
    """Counts are compared after rounding to the middle of their level, which is all the filter keeps."""
    rnd = random.Random(8)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(40)], [1 / (i + 1) for i in range(40)], k=rnd.randint(0, 30))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "New W1  w2\n"])), "doc_id int, text string")
    tokens = {r.doc_id: ["\n", *(r.text or "").lower().split(), "\n"] for r in docs.collect()}
    words = collections.Counter(t for own in tokens.values() for t in own[1:])
    pairs = collections.Counter(p for own in tokens.values() for p in itertools.pairwise(own))
    base, prior = language_model.BASE, language_model.PRIOR

    def kept(n):
        level = math.floor(math.log(n, base) + 1e-9) + 1 if n else 0
        return base ** (level - 1) * (1 + base) / 2 if level > 1 else level

    size = words.total() + len(words) + 1
    for row in language_model.score(docs, language_model.fit(docs)).collect():
        expected = sum(
            math.log10((kept(pairs[h, w]) + prior * (kept(words[w]) + 1) / size) / (kept(words[h]) + prior))
            for h, w in itertools.pairwise(tokens[row.doc_id])
        )
        assert row.score == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("filter_bytes,common", [(0, 0), (0, 10), (150, 10), (400, 1 << 20)])
def test_scores_do_not_depend_on_what_is_broadcast(spark, monkeypatch, filter_bytes, common):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(60)], [1 / (i + 1) for i in range(60)], k=rnd.randint(0, 30))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7]), (None, None)], "doc_id int, text string")
    other = docs.union(spark.createDataFrame([(-1, "w1 unseen w2 w59 w58"), (-2, "")], docs.schema))
    ranked = lambda model: sorted(language_model.score(other, model).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    whole = ranked(language_model.fit(docs.where("doc_id % 7 <> 2")))
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    model = language_model.fit(docs.where("doc_id % 7 <> 2"), filter_bytes=filter_bytes)
    assert model.shelves
    for row, expected in zip(ranked(model), whole, strict=True):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(expected[3:], rel=1e-9)


def _rows_from_python(df):
    """Rows that each Python step of a query returned when it was collected."""
    df.collect()
    nodes, rows = [df._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        nodes += [node.executedPlan()] if name == "AdaptiveSparkPlan" else [node.plan()] if name.endswith("QueryStage") else []
        made = node.metrics().get("pythonNumRowsReceived")
        rows += [made.get().value()] if made.isDefined() else []
    return rows


def test_shelves_answer_blocks_of_texts_and_not_each_text(spark, monkeypatch):
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices([f"w{i}" for i in range(3000)], k=40)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(2)
    monkeypatch.setattr(language_model, "COMMON_WORDS", 0)
    model = language_model.fit(docs, filter_bytes=0)
    rows = _rows_from_python(language_model.score(docs, model))
    assert len(rows) >= 3 and len(texts) <= max(rows) < 2 * len(texts)


@pytest.mark.parametrize("most_texts,most_entries", [(1, 1 << 20), (1 << 16, 1), (1 << 16, 400)])
def test_scores_do_not_depend_on_blocks(spark, monkeypatch, most_texts, most_entries):
    texts = [" ".join(f"w{i * j % 50}" for j in range(i % 40)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id int, text string").coalesce(1)
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)
    model = language_model.fit(docs, filter_bytes=100)
    ranked = lambda: sorted(language_model.score(docs, model).collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    whole = ranked()
    monkeypatch.setattr(language_model, "BLOCK_TEXTS", most_texts)
    monkeypatch.setattr(language_model, "BLOCK_ENTRIES", most_entries)
    for row, expected in zip(ranked(), whole, strict=True):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(expected[3:], rel=1e-9)


def test_filter_returns_the_level_of_every_count(spark):
    rows = [(language_model.PAIR, i * 7919 << 20 | i, i % 9 + 1) for i in range(3000)]
    bits = language_model._build(spark.createDataFrame(rows, "kind int, key long, level long"))
    keys = np.array([k for _, k, _ in rows], np.uint64)
    found = language_model.lookup(bits, language_model.PAIR, keys)
    levels = np.array([n for *_, n in rows])
    least = np.where(levels > 1, language_model.BASE ** (levels - 1.0) * (1 + language_model.BASE) / 2, 1)
    assert (found >= least - 1e-9).all() and (np.abs(found - least) < 1e-9).mean() > 0.99


def test_personal_data_equals_the_plain_patterns(docs):
    rows = personal_data.find(docs, keep=["doc_id", "text"]).collect()
    assert len(rows) == docs.count()
    [row] = [r for r in rows if r.doc_id == 11]
    found = [(s.kind, row.text[s.start : s.stop]) for s in row.spans]
    assert found == [
        ("email", "joe.b@mail.example.com"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (293) 555-9179"),
    ]
    assert all(not r.spans for r in rows if r.doc_id != 11)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid(kind: str, found: str) -> bool:
    digits = [int(d) for d in found if d.isdigit()]
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2]) + sum(digits[::-2])
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
        "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_base_spans_equal_the_plain_patterns(spark):
    """Random texts of made-up fragments; proposed spans overlap no base span."""
    rnd = random.Random(11)
    parts = ["4111 1111 1111 1111", "+1 (293) 555-9179", "(293) 555-9179", "10.2.3.4", "a.b@c.example", "a@b", " ", ",", "7", ".", "é", "😀", "@", "x"]
    rows = [(i, "".join(rnd.choices(parts, k=rnd.randint(0, 25)))) for i in range(1500)]
    for row in personal_data.find(spark.createDataFrame(rows, "doc_id int, text string"), keep=["text"]).collect():
        base = [
            (kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, row.text) if _is_valid(kind, m[0])
        ]
        assert [(s.kind, s.start, s.stop) for s in row.spans if s.strict] == base
        for s in row.spans:
            assert s.strict or not any(a < s.stop and s.start < b for _, a, b in base)


def test_texts_full_of_personal_data_take_little_time(spark):
    text = ", ".join(f"+1 (293) 555-{i:04d} or (293) 555-{i:04d}" for i in range(9000))
    began = time.monotonic()
    [row] = personal_data.find(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert sum(s.strict for s in row.spans) == 9000 and time.monotonic() - began < 60


def test_text_statistics_and_verdicts(docs):
    for row in quality_rules.judge(docs, keep=["doc_id", "text"]).collect():
        words = WORDS.findall(row.text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
        lines = [x for x in (row.text or "").split("\n") if WORDS.search(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_outliers_are_rejected_and_regular_texts_kept(spark):
    rnd = random.Random(5)
    plain = [" ".join(rnd.choices(["alpha", "beta", "gamma", "of", "delta", "it"], k=rnd.randint(60, 300))) for _ in range(200)]
    junk = [t.replace(" ", "%%% ") for t in plain[:10]]
    docs = spark.createDataFrame(list(enumerate(plain + junk)), "doc_id int, text string").selectExpr("*", "'en' lang", "null source")
    kept = {r.doc_id for r in quality_rules.judge(docs).collect() if r.kept}
    assert kept == set(range(200))


def test_outliers_are_rejected_where_they_are_many_or_their_group_is_tiny(spark):
    rnd = random.Random(6)
    plain = [" ".join(rnd.choices(["alpha", "beta", "gamma", "of", "delta", "it"], k=rnd.randint(60, 300))) for _ in range(300)]
    # Made-up junk: two fifths of one source, and one of three texts of another.
    rows = [(i, t.replace(" ", "%%% ") if i < 80 or i == 200 else t, "a" if i < 200 else "b" if i < 203 else "c") for i, t in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").selectExpr("*", "'en' lang")
    kept = {r.doc_id for r in quality_rules.judge(docs).collect() if r.kept}
    assert kept == {*range(80, 200), *range(201, 300)}


def test_lines_of_many_sites_are_removed(spark):
    body = "a line that is found on this page only, number {} of all the pages in the whole test"
    rows = [(i, f"{body.format(i)}\n\n  all rights reserved\nseen on few", f"s{i % 12}" if i else None) for i in range(24)]
    rows += [(100 + i, "a copied page without own lines", f"s{i}") for i in range(12)] + [(200, None, "s1"), (201, "", "s1")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").selectExpr("*", "'x' n_lines")
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs, min_sites=12).collect()}
    assert got[3].text == f"{body.format(3)}\n" and got[3].n_removed == 2 and got[3].n_lines == 4
    assert got[100].text == "a copied page without own lines" and got[200].text is None and got[201].text == ""
    assert all(r.n_removed == 0 for r in line_dedup.drop_shared_lines(docs, min_sites=13).collect())


def test_a_short_text_loses_the_long_footer_under_it(spark):
    footer = "this licence text stands under every page and is much longer than what the page itself has to say"
    rows = [(i, f"note {i}\n{footer}", f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    assert {r.text for r in line_dedup.drop_shared_lines(docs).collect()} == {f"note {i}" for i in range(12)}


def test_short_sentences_stay_and_footers_of_short_lines_go(spark):
    own = "a sentence that only page {} of the whole test has"
    rows = [(i, f"{own.format(i)}\nAnd.\n{own.format(-i - 1)}\nHome\n\nContact", f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    for row in line_dedup.drop_shared_lines(docs).collect():
        assert row.text == f"{own.format(row.doc_id)}\nAnd.\n{own.format(-row.doc_id - 1)}\n" and row.n_removed == 2


@pytest.mark.parametrize("n", [60, 600])
def test_common_sentences_stay_and_footers_go_at_any_size(spark, n):
    # Made-up dialogue: a few stock sentences in changing order, over the same footer.
    stock = ["Yes.", "No.", "I do not know what to say.", "Why?", "He laughed.", "She looked at him.", "What is it?", "Come in."]
    footer = ["Home", "About us", "Subscribe to our newsletter"]
    shuffle, rows = random.Random(n), []
    for i in range(n):
        body = [f"Page {i} has this line alone."]
        for _ in range(4):
            body += [*shuffle.sample(stock, 2), f"So does line {shuffle.random()}."]
        rows.append((i, "\n".join(body), "\n".join(body + footer), f"s{i % 20}"))
    docs = spark.createDataFrame(rows, "doc_id int, body string, text string, source string")
    for row in line_dedup.drop_shared_lines(docs).collect():
        assert row.text == row.body and row.n_removed == 3


def test_passages_equal_a_search_of_every_place(spark):
    rnd = random.Random(8)
    vocabulary = [f"v{i}" for i in range(60)]
    items = [(i, " ".join(rnd.choices(vocabulary, k=k))) for i, k in enumerate((4, 10, 25, 40))] + [(9, "..."), (10, None)]
    texts = [None, "", "v1"]
    for _, item in items[:4] * 3:
        noise = rnd.choices(vocabulary, k=30)
        texts.append(" ".join([*noise, item.upper().replace(" ", ", "), *noise]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    windows = {}
    for i, item in items:
        words = re.findall(r"[0-9a-z]+", item or "")
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(i))
    passages = decontamination.find_passages(docs, benchmark)
    for row in decontamination.contamination(passages).collect():
        words = re.findall(r"[0-9a-z]+", (row.text or "").lower())
        hit, names = set(), set()
        for window, of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= of
        assert (row.n_words, row.n_hit, row.items) == (len(words), len(hit), sorted(names))
        assert row.contaminated == bool(hit)


def test_a_shifted_passage_is_a_proximity_match(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, item.replace("five", "five extra"))], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    [row] = decontamination.find_passages(docs, benchmark).collect()
    assert row.matches and not any(m.exact for m in row.matches)


def test_proximity_matches_do_not_depend_on_other_texts():
    """A replaced word and a shifted one, alone and among texts that hold the rare words often or not at all."""
    item = "one two three four five six seven eight nine ten eleven twelve".split()
    windows = decontamination.Windows([("a", " ".join(item)), ("b", "one two three four other words here six seven eight nine ten")])
    near = [w.encode() for w in ["x", *item[:4], "changed", *item[5:8], "more", *item[8:], "y"]]
    alone = sorted(m[1:] for m in windows.search([near]))
    assert alone and not any(exact for *_, exact in alone)
    for others in ([[b"five"] * 50], [[b"one", b"eleven"] * 9, [b"z"]], [near]):
        assert sorted(m[1:] for m in windows.search([near, *others]) if m[0] == 0) == alone
        assert sorted(m[1:] for m in windows.search([*others, near]) if m[0] == len(others)) == alone


def test_main_text_without_page_furniture(spark):
    # A made-up page.
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class='ad'>Buy</div><article>"
        "<h1>Head &amp; line</h1><p>First  <b>long</b> paragraph\nof the article, with words.<p>Yes.</p><form>Name</form>"
        "<div class='comments'><p>Nice text</p></div></article><footer>End</footer><script>var x='<p>';</script></body></html>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain words")], "page_id int, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {1: "Head & line\nFirst long paragraph of the article, with words.\nYes.", 2: "", 3: "", 4: "plain words"}


@pytest.mark.parametrize(
    "body",
    [
        "<p class=notice>Note<p>Text</p><p>More</p>",
        "<div><p class=notice>Note</div><p>Text</p><p>More</p>",
        "<ul><li class=ad>Buy<ul><li>this<li>that</ul><li>Text<li>More</ul>",
        "<dl><dt class=ad>Buy<dd>Text<dd>More</dl>",
        "<table><tr class=ad><td>Buy<td>now<tr><td>Text</table><p>More",
        "<div class=ad><p>Buy<p>now</p><b>this</b></div><p>Text<p>More",
    ],
)
def test_a_left_out_element_without_end_tag_ends_where_html_ends_it(body):
    # Made-up pages.
    assert page_text.main_text(f"<article>{body}</article>") == "Text\nMore"


def test_text_of_nested_and_neighbouring_containers():
    # A made-up page.
    long = "The {} paragraph has enough words to count as prose on any page."
    one, two, three = (long.format(x) for x in ("first", "second", "third"))
    links = "".join(f"<li><a href=x><b><i>L{i}</i></b></a></li>" for i in range(12))
    page = f"<main><h1>A heading</h1><p>{one}</p><article><p>{two}</p><p>{two}</p></article><article><p>{three}</p></article><ul>{links}</ul></main>"
    got = page_text.main_text(page).split("\n")
    assert got[:5] == ["A heading", one, two, two, three] and "L11" not in got


PROSE = "One long sentence has more than ten words in it, as prose on any page has."


@pytest.mark.parametrize(
    "page,text",
    [
        (f"<div class='content no-sidebar'><p>{PROSE}</p><p>End.</p></div>", f"{PROSE}\nEnd."),
        (f"<form><nav>Menu</nav><p>{PROSE}</p><p>End.</p></form><footer>{PROSE}</footer>", f"{PROSE}\nEnd."),
        (f"<article><p class='share-price'>Up 3 %</p><p>{PROSE}</p></article>", f"Up 3 %\n{PROSE}"),
        (f"<main><article><p>{PROSE}</p></article><article><p>{PROSE}</p><p>Bye.</p></article></main>", f"{PROSE}\n{PROSE}\nBye."),
        (f"<ul><li><a>Home</a><li><a>News</a></ul><h1>Title</h1><p>{PROSE}</p><p>Short.</p><p>End.</p>", f"Title\n{PROSE}\nShort.\nEnd."),
        (f"<div class='ad-box'>{PROSE}</div><article>Short.</article><div id='comment-list'>{PROSE}</div>", "Short."),
        (f"<nav>Menu</nav><footer>{PROSE}<div class=ad>{PROSE}</div></footer>", ""),
    ],
)
def test_names_alone_never_empty_a_page(page, text):
    # Made-up pages.
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("page", ["<p>Text</p><nav>" + "<i>" * 10**5, "<p>Text</p>" + "<a b" * 10**5, "<p>Text" + "<div>" * 10**5])
def test_broken_markup_takes_little_time(page):
    began = time.process_time()
    assert page_text.main_text(page) == "Text"
    assert time.process_time() - began < 10


def test_classifier_on_held_out_texts(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        words = rnd.choices(["alpha", "beta", "gamma", "delta", "it"], k=40)
        rows.append((i, " ".join(w + "$$$" * (i % 4 == 0) for w in words), int(i % 4 > 0)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = quality_classifier.train(docs, docs.where("doc_id < 400"))
    held = quality_classifier.score(docs.where("doc_id >= 400"), model).collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in held)


def test_every_operator_accepts_an_empty_table_and_odd_rows(docs, ranks_path):
    empty = docs.where(F.lit(False))
    model = language_model.fit(empty)
    for rows in (empty, docs):
        n = rows.count()
        assert language_model.score(rows, model).count() == n
        assert simhash.near_duplicates(rows).count() == n
        assert line_dedup.drop_shared_lines(rows).count() == n
        assert quality_classifier.score(rows, quality_classifier.fit([], np.zeros(0))).count() == n
    assert quality_rules.judge(empty).count() == 0 and personal_data.find(empty).count() == 0
