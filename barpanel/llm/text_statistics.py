"""Counts of words, symbols and repetition in texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barpanel.llm.columns import quoted

# ASCII white space separates words; every other character belongs to one.
BLANKS = " \t\n\u000b\f\r"
WINDOW = 8


def repetition_statistics(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns plus ``n_words`` and counts of characters and repetition (long).

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line,
    and ``n_repeat_words`` words that lie in a run of eight words found more
    than once in the text. Runs are compared by 64-bit hashes, built up from
    those of single words by doubling. Null texts have no words.
    """
    text_column = F.coalesce(F.col(quoted(text)).cast("string"), F.lit(""))
    frame = docs.select(*[F.col(quoted(c)) for c in keep], text_column.alias("__text"))
    blanks = F.lit(BLANKS)
    frame = frame.withColumn("__words", F.split(F.btrim("__text", blanks), "[\\x20\\x09-\\x0D]+"))
    frame = frame.withColumn("__words", F.when(F.btrim("__text", blanks) != "", F.col("__words")).otherwise(F.array()))
    lines = F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, blanks) != "")
    frame = frame.withColumns({"__lines": lines, "__runs": F.transform("__words", lambda w: F.xxhash64(w))})
    for step in (1, 2, 4):
        frame = frame.withColumn("__runs", F.expr(f"transform(__runs, (h, i) -> xxhash64(h, get(__runs, i + {step})))"))
    frame = frame.withColumn("__runs", F.expr(f"slice(__runs, 1, greatest(0, size(__words) - {WINDOW - 1}))"))
    # Starts of repeated runs: neighbours with one hash after sorting by hash. Most texts have none.
    frame = frame.withColumn("__sorted", F.expr("""
        CASE WHEN size(array_distinct(__runs)) < size(__runs)
             THEN sort_array(transform(__runs, (h, i) -> struct(h AS h, i AS i))) END"""))
    frame = frame.withColumn("__starts", F.expr("""sort_array(transform(
        filter(transform(__sorted, (x, k) -> struct(x.i AS i,
            x.h <=> get(__sorted, k - 1).h OR x.h <=> get(__sorted, k + 1).h AS again)), x -> x.again), x -> x.i))"""))
    covered = f"""aggregate(__starts, struct(0L AS n, 0 AS upto),
        (s, i) -> struct(s.n + i + {WINDOW} - greatest(i, s.upto) AS n, i + {WINDOW} AS upto), s -> s.n)"""
    return frame.select(
        *[F.col(quoted(c)) for c in keep],
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count("__text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
