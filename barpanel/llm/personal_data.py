"""Find personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns give the base spans, which always stay. Looser patterns propose
more: spelled-out addresses, shorter cards, phone numbers without a country
code. Nobody has labelled these, so labelers vote on every candidate: the
strict rule, a gazetteer (domains, issuers, area codes) and the words around
it. Expectation-maximisation estimates how reliable each labeler is from how
they agree, and the resulting probabilities train a naive-Bayes classifier on
the span's shape and surroundings, which decides on the proposed spans.

Everything that touches text is a column expression. Only counts of vote and
feature combinations, a few hundred rows at any size, come to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barpanel.config import run_folder
from barpanel.llm.columns import quoted

KINDS = ("email", "ip", "card", "phone")

# Possessive loops and look-behinds keep long runs of characters linear; the matches are those of the plain patterns
# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and so on.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:\(at\)|\[at\]|\{at\})\x20?[A-Za-z0-9-]{1,63}"
    r"(?:\x20?(?:\(dot\)|\[dot\]|\{dot\}|\.)\x20?[A-Za-z0-9-]{1,63}){1,4}",
    "card": r"(?<![0-9A-Za-z.-])3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9A-Za-z-])",
    "phone": r"(?<![0-9A-Za-z+.(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
}
# What a text must contain before a pattern is tried.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

# Gazetteers: common top-level domains, first digits of card issuers, and first digits of area codes.
DOMAINS = "com|net|org|edu|gov|info|io|de|fr|es|it|uk|nl|eu|ch|at|us|ca|au|jp"
GAZETTEER = {
    "email": rf"(?i)(?:\.|dot\)|dot\]|dot\}})\x20?(?:{DOMAINS})$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|address)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|client|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment|paid)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|contact|whatsapp)\b",
}
# Words before numbers that are no personal data.
MISLEADING = r"(?i)\b(?:version|release|isbn|issn|order|invoice|section|figure|table|page|part|serial|model)\b[^0-9]*$"

ACCEPT = 0.9
LABELERS = 3


def _spans(text: str, kind: str, pattern: str, strict: bool) -> str:
    """Matches of a pattern and the gaps between them, or null without a match."""
    own = pattern.replace("\\", "\\\\").replace("'", "\\'")
    needs = f"contains({text}, '{NEEDS[kind]}') AND " if strict and NEEDS[kind] else ""
    return f"""CASE WHEN {needs}{text} RLIKE '{own}' THEN
        struct(regexp_extract_all({text}, '{own}', 0) AS m, split({text}, '{own}', -1) AS g) END"""


def _placed(source: str, kind: str, strict: bool) -> str:
    """Spans of one pattern from its matches ``m`` and the gaps ``g`` around them, whose lengths add up to places.

    The sums double their reach each time, so a text full of matches takes few passes over them.
    """
    lengths = f"transform({source}.m, (m, i) -> length({source}.g[i]) + IF(i > 0, length({source}.m[i - 1]), 0))"
    starts = f"""aggregate(sequence(0, length(bin(size({source}.m))) - 1), {lengths}, (sums, k) ->
        transform(sums, (s, i) -> s + IF(i >= shiftleft(1, k), sums[i - shiftleft(1, k)], 0)))"""
    return f"""coalesce(transform({starts}, (start, i) -> struct('{kind}' AS kind, start AS start,
        start + length({source}.m[i]) AS stop, {source}.m[i] AS found, right({source}.g[i], 40) AS before,
        left({source}.g[i + 1], 20) AS after, {str(strict).lower()} AS strict)), array())"""


_DIGITS = "regexp_replace(s.found, '[^0-9]', '')"
# What a match of a strict pattern must fulfil besides; a failing one is dropped.
_VALID = f"""CASE s.kind
    WHEN 'ip' THEN forall(split(s.found, '[.]'), p -> coalesce(try_cast(p AS bigint) <= 255, false))
    WHEN 'card' THEN length({_DIGITS}) BETWEEN 16 AND 19 AND luhn_check({_DIGITS})
    WHEN 'phone' THEN length({_DIGITS}) BETWEEN 8 AND 15
    ELSE true END"""


# The strict spans by start, each with the furthest end so far (doubling its reach as above); then, for a span ``s``, the
# number of them that start before its end, by binary search, and whether one reaches into it.
_REACH = """aggregate(sequence(0, length(bin(size(strict)))), array_sort(transform(strict, s -> struct(s.start AS start, s.stop AS stop))),
    (spans, k) -> transform(spans, (s, i) -> struct(s.start AS start,
        IF(i >= shiftleft(1, k), greatest(s.stop, spans[i - shiftleft(1, k)].stop), s.stop) AS stop)))"""
_BEFORE = """aggregate(sequence(length(bin(size(reach))), 0, -1), 0, (n, k) ->
    IF(n + shiftleft(1, k) <= size(reach), IF(reach[n + shiftleft(1, k) - 1].start < s.stop, n + shiftleft(1, k), n), n))"""
_OVERLAPS = f"try_element_at(reach, nullif({_BEFORE}, 0)).stop > s.start"


def _by_kind(patterns: dict[str, str], value: str) -> str:
    cases = " ".join(
        f"WHEN '{kind}' THEN {value} RLIKE '{p}'" for kind, p in ((k, p.replace("\\", "\\\\")) for k, p in patterns.items())
    )
    return f"CASE s.kind {cases} END"


def _side(value: str) -> str:
    return f"""CASE WHEN {value} = '' THEN 'edge' WHEN {value} RLIKE '[0-9]' THEN 'digit'
        WHEN {value} RLIKE '\\\\p{{L}}' THEN 'letter' WHEN {value} RLIKE '\\\\s' THEN 'blank' ELSE 'mark' END"""


def candidates(docs: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns and ``spans``: all valid strict spans, and loose ones that overlap none of them.

    A span has its kind, place (code points, end exclusive), the votes of the
    labelers (1 for, -1 against, 0 for no opinion) and its features.
    """
    frame = docs.select(*[F.col(quoted(c)).alias(f"k{i}") for i, c in enumerate(keep)],
                        F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("t"))
    ids = [f"k{i}" for i in range(len(keep))]
    patterns = [(k, p, True) for k, p in STRICT.items()] + [(k, p, False) for k, p in LOOSE.items()]
    frame = frame.withColumns({f"p{i}": F.expr(_spans("t", *p)) for i, p in enumerate(patterns)})
    none = "cast(array() AS array<struct<kind: string, start: int, stop: int, found: string, before: string, after: string, strict: boolean>>)"
    placed = [f"CASE WHEN p{i} IS NULL THEN {none} ELSE {_placed(f'p{i}', k, strict)} END" for i, (k, _, strict) in enumerate(patterns)]
    frame = frame.select(*ids, F.expr(f"concat({', '.join(placed[:4])})").alias("strict"), F.expr(f"concat({', '.join(placed[4:])})").alias("loose"))
    frame = frame.withColumn("strict", F.expr(f"filter(strict, s -> {_VALID})"))
    frame = frame.withColumn("reach", F.expr(_REACH)).withColumn("loose", F.expr(f"filter(loose, s -> NOT coalesce({_OVERLAPS}, false))"))
    vote = f"""array(
        CASE WHEN s.strict THEN 1 ELSE 0 END,
        CASE WHEN {_by_kind(GAZETTEER, 's.found')} THEN 1 ELSE -1 END,
        CASE WHEN s.before RLIKE '{MISLEADING.replace(chr(92), chr(92) * 2)}' THEN -1
             WHEN {_by_kind(CONTEXT, 's.before')} THEN 1 ELSE 0 END)"""
    features = f"""array(
        concat('digits ', length({_DIGITS})), concat('before ', {_side('right(s.before, 1)')}),
        concat('after ', {_side('left(s.after, 1)')}), concat('gazetteer ', {_by_kind(GAZETTEER, 's.found')}),
        concat('misled ', s.before RLIKE '{MISLEADING.replace(chr(92), chr(92) * 2)}'))"""
    spans = f"""transform(concat(strict, loose), s -> struct(s.kind AS kind, s.start AS start, s.stop AS stop,
        s.strict AS strict, {vote} AS votes, {features} AS features))"""
    return frame.select(*[F.col(i).alias(c) for i, c in zip(ids, keep, strict=True)], F.expr(spans).alias("spans"))


def reliabilities(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with these votes is personal data, by expectation-maximisation.

    ``votes`` counts candidates by their votes. Each labeler has a rate of each
    vote for real spans and for others; both start from trusting the votes.
    """
    chance = {v: 1 / (1 + math.exp(-1.5 * sum(v))) for v in votes}
    for _ in range(rounds):
        rates = []
        for real in (True, False):
            weight = {v: n * (chance[v] if real else 1 - chance[v]) for v, n in votes.items()}
            total = sum(weight.values())
            # One vote for the truth's side beforehand keeps the classes from changing places.
            prior = {1: 2.0 if real else 0.5, 0: 1.0, -1: 0.5 if real else 2.0}
            table = [
                {x: (sum(w for v, w in weight.items() if v[j] == x) + prior[x]) / (total + 3.5) for x in prior}
                for j in range(LABELERS)
            ]
            rates.append((total + 1, table))
        for v in votes:
            real, other = (math.log(n) + sum(math.log(t[x]) for t, x in zip(table, v, strict=True)) for n, table in rates)
            chance[v] = 1 / (1 + math.exp(min(500, other - real)))
    return chance


def find(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), accept: float = ACCEPT) -> DataFrame:
    """The ``keep`` columns and ``spans`` of personal data for every row.

    ``spans`` is sorted by kind (in the order of ``KINDS``) and place; ``strict``
    marks base spans, the others were proposed and accepted with a probability
    of at least ``accept``. Null and empty texts have no spans; repeated rows
    have the same ones. Candidates are stored in the shared run folder, so that
    texts are searched once.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "personal-data")
    candidates(docs, text, [*keep]).write.parquet(path)
    stored = spark.read.parquet(path)

    every = stored.select(F.explode("spans").alias("s")).select("s.*")
    counts = {(r.kind, tuple(r.votes)): r["count"] for r in every.groupBy("kind", "votes").count().collect()}
    chance = {}
    for kind in KINDS:
        own = {v: n for (k, v), n in counts.items() if k == kind}
        chance |= {(kind, v): p for v, p in reliabilities(own).items()}

    grouped = every.select("kind", "votes", F.explode("features").alias("feature")).groupBy("kind", "votes", "feature")
    weights: dict[tuple[str, str], list[float]] = {}
    for row in grouped.count().collect():
        real, other = weights.setdefault((row.kind, row.feature), [0.5, 0.5])
        p = chance[row.kind, tuple(row.votes)]
        weights[row.kind, row.feature] = [real + p * row["count"], other + (1 - p) * row["count"]]
    logs: dict[str, float] = {}
    for kind in KINDS:
        real, other = (1 + sum(n * (p if side else 1 - p) for (k, v), n in counts.items() if k == kind for p in [chance[k, v]]) for side in (1, 0))
        logs[f"{kind} "] = math.log(real / other)
        logs |= {f"{k} {f}": math.log(a / real) - math.log(b / other) for (k, f), (a, b) in weights.items() if k == kind}
    table = F.create_map(*[F.lit(x) for pair in logs.items() for x in pair])
    stored = stored.withColumn("w", table)
    odds = "aggregate(s.features, w[concat(s.kind, ' ')], (o, f) -> o + coalesce(w[concat(s.kind, ' ', f)], 0D))"
    order = " ".join(f"WHEN '{k}' THEN {i}" for i, k in enumerate(KINDS))
    kept = f"filter(spans, s -> s.strict OR {odds} >= {math.log(accept / (1 - accept))}D)"
    ranked = f"array_sort(transform({kept}, s -> struct(CASE s.kind {order} END AS k, s.start AS start, s.stop AS stop, s.strict AS strict)))"
    names = ", ".join(f"'{k}'" for k in KINDS)
    named = f"transform({ranked}, s -> struct(array({names})[s.k] AS kind, s.start AS start, s.stop AS stop, s.strict AS strict))"
    return stored.select(*map(quoted, keep), F.expr(named).alias("spans"))
