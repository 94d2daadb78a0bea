"""Remove boilerplate lines that recur across many sites.

A line's spread is the number of distinct sites that hold it. HyperLogLog
sketches of the sites, one per line hash, are merged by aggregation, so a line
on every page costs one small sketch per task. Where an estimate is too close
to the threshold to decide, the line's distinct sites are counted exactly.

Ordinary sentences reach many sites too, the more so the larger the corpus. They
stand among changing lines, while boilerplate comes with the same line before or
after it, or at the same end of the text. That tells them apart at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barpanel.config import checkpoint_root, run_folder
from barpanel.llm.columns import free_name, other_columns, quoted
from barpanel.llm.text_statistics import BLANKS

MIN_SITES = 10
# Sketches of 2^12 buckets err by 1.6 % (one standard deviation).
SKETCH_BITS = 12
# Lines of fewer characters can recur by chance, so their neighbours decide.
SHORT_LINE = 60
_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes ``h`` of lines that occur on ``min_sites`` sites or more; ``lines`` holds only ``h`` and ``site``."""
    checkpoint_root(lines.sparkSession)
    spread = lines.groupBy("h").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("s"))
    spread = spread.select("h", F.hll_sketch_estimate("s").alias("sites"))
    margin = max(1.0, 4 * _ERROR * min_sites)
    # One row per line that may matter, which three later steps read.
    spread = spread.where(F.col("sites") >= min_sites - margin).checkpoint()
    unsure = spread.where(F.col("sites") <= min_sites + margin).select("h")
    counted = lines.join(unsure, "h", "left_semi").distinct().groupBy("h").agg(F.count("site").alias("n"))
    sure = spread.where(F.col("sites") > min_sites + margin).select("h")
    return sure.union(counted.where(F.col("n") >= min_sites).select("h"))


def steady_lines(places: DataFrame) -> DataFrame:
    """Hashes ``h`` of lines that have one and the same neighbour ``before`` or ``after`` them in at least half of their places.

    A NULL neighbour is the start or end of a text.
    """
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("beside")) for side in ("before", "after")])
    counted = places.select("h", F.inline(sides)).groupBy("h", "side", "beside").count()
    shares = counted.groupBy("h", "side").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    return shares.where("2 * most >= all").select("h").distinct()


def drop_shared_lines(
    docs: DataFrame,
    text: str = "text",
    site: str = "source",
    doc_id: str = "doc_id",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """All rows and columns, with cross-site lines taken out of the text.

    Lines are compared without white space at their ends; blank lines are never
    removed, and lines of fewer than 60 characters only if the line before or
    after them, blank ones aside, is the same in half of their places. Adds ``n_lines`` and ``n_removed`` (long), which replace input
    columns of these names. A text made wholly of shared lines is left whole: it
    is a copy of another document, which near-duplicate removal has to judge,
    not a page with boilerplate. Null and empty texts stay as they are, a null site counts as
    no site, and repeated rows lose the same lines.
    """
    source, identity = F.col(quoted(text)).cast("string"), F.col(quoted(doc_id))
    # Texts find their lines again by id and content, so that copies spread over the tasks and ids may be missing.
    one, two = free_name(docs, "hash_1"), free_name(docs, "hash_2")
    docs = docs.select(*map(quoted, other_columns(docs, ["n_lines", "n_removed"])))
    keyed = docs.withColumns({one: F.xxhash64(source, identity), two: F.xxhash64(identity, source)})
    trimmed = F.transform(F.split(source, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)))
    hashed = F.transform(trimmed, lambda x, i: F.struct(i.alias("i"), F.xxhash64(x).alias("h"), F.length(x).alias("size")))
    split = keyed.select(
        F.col(one).alias("k1"), F.col(two).alias("k2"), F.col(quoted(site)).cast("string").alias("site"),
        F.filter(hashed, lambda x: x["size"] > 0).alias("lines"),
    )
    lines = split.select(
        "k1", "k2", "site",
        F.inline(
            F.transform(
                "lines",
                lambda x, k: F.struct(
                    x["i"].alias("i"), x["h"].alias("h"), (x["size"] < SHORT_LINE).alias("short"),
                    F.get("lines", k - 1)["h"].alias("before"), F.get("lines", k + 1)["h"].alias("after"),
                ),
            )
        ),
    )
    shared = shared_lines(lines.where("site IS NOT NULL").select("h", "site"), min_sites)
    # The places of shared lines serve two steps.
    path = run_folder(docs.sparkSession, "shared-lines")
    lines.drop("site").join(shared, "h", "left_semi").write.parquet(path)
    places = docs.sparkSession.read.parquet(path)
    short = places.where("short")
    boilerplate = places.where("NOT short").union(short.join(steady_lines(short), "h", "left_semi").select(*places.columns))
    hits = boilerplate.groupBy("k1", "k2").agg(F.collect_set("i").alias("hit"))
    hits = hits.withColumnsRenamed({"k1": one, "k2": two, "hit": (hit := free_name(docs, "hit"))}).hint("shuffle_hash")

    left = free_name(docs, "left")
    joined = keyed.join(hits, [one, two], "left").withColumn(left, F.split(source, "\n"))
    joined = joined.withColumn("n_lines", F.coalesce(F.size(left), F.lit(0)).cast("long"))
    rest = f"array_except(sequence(0, size({left}) - 1), {hit})"
    joined = joined.withColumn(left, F.expr(f"array_join(transform({rest}, i -> {left}[i]), '\n')"))
    cut = F.coalesce(F.btrim(left, F.lit(BLANKS)) != "", F.lit(False))
    joined = joined.withColumns(
        {"n_removed": F.when(cut, F.size(hit)).otherwise(0).cast("long"), text: F.when(cut, F.col(left)).otherwise(source)}
    )
    return joined.select(*map(quoted, docs.columns), "n_lines", "n_removed")
