"""Reject documents whose statistics are outliers among those of their language and source.

Each group of documents gets a robust centre and covariance by the minimum
covariance determinant: starting from medians, the estimate is refitted on the
half of the group that lies closest to it until it settles. One more fit takes in
all documents that this estimate finds regular. Distances are then measured
against what regular documents look like, however odd the others are, as long as
they are fewer. Groups too small for an estimate of their own are judged by that
of the next wider group, the language. All estimates are plain aggregates with
partial sums, so a source that holds a third of the corpus is reduced where it is
read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barpanel.config import checkpoint_root, run_folder
from barpanel.llm.columns import quoted
from barpanel.llm.text_statistics import repetition_statistics

# Transformed statistics and the least deviation that each is taken to have.
FEATURES = {
    "ln(n_words)": 0.6,
    "ln(word_chars / n_words)": 0.12,
    "ln(0.01 + n_symbols / word_chars)": 0.35,
    "ln(0.03 + n_repeat_words / n_words)": 0.6,
    "ln(1 + n_dup_lines)": 0.6,
}
# Share of a group that the estimates rest on: just over half, so that the core of a tiny group is a majority too.
CORE_SHARE = 0.5001
# A refit shrinks the covariance; the estimates have settled when no logarithm of a determinant falls by more than this.
SETTLED = 0.01
# Squared distance that 97.5 % of regular documents stay below.
REGULAR = 12.83
# Squared distance from which a document is an outlier; five independent normal values pass it once in 100,000.
CUTOFF = 30.86
# Median of the squared length of five independent standard normal values.
_MEDIAN = 4.351
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_D = len(FEATURES)
_AXES = range(_D)
# Texts that a group needs for estimates of its own: five for each statistic.
LEAST_TEXTS = 5 * _D


def _whitened(groups: DataFrame) -> DataFrame:
    """Replace the covariance ``c`` (by rows) by ``w``, the inverse of its Cholesky factor (lower triangle by rows).

    Adds the logarithm ``v`` of its determinant. Computed once per group, one column per value.
    """
    made = []
    for i in _AXES:
        for j in range(i + 1):
            value = f"c[{i * _D + j}] " + " ".join(f"- l{i}{k} * l{j}{k}" for k in range(j))
            value = f"sqrt(greatest(1e-12, {value}))" if i == j else f"({value}) / l{j}{j}"
            groups = groups.withColumn(f"l{i}{j}", F.expr(value))
    for i in _AXES:
        for j in range(i + 1):
            value = "1D" if i == j else "-(" + " + ".join(f"l{i}{k} * w{k}{j}" for k in range(j, i)) + ")"
            groups = groups.withColumn(f"w{i}{j}", F.expr(f"{value} / l{i}{i}"))
            made.append(f"w{i}{j}")
    volume = " + ".join(f"2 * ln(l{i}{i})" for i in _AXES)
    return groups.select("cell", "m", F.array(*made).alias("w"), F.expr(volume).alias("v"))


def _with_distance(rows: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of ``x`` from centre ``m``, whitened by ``w``."""
    # Written with array functions: unrolled, the sums make generated code that is slow and costly to compile.
    return rows.withColumn("distance", F.expr(f"""aggregate(sequence(0, {_D - 1}), 0D, (d, i) -> d + pow(
        aggregate(sequence(0, i), 0D, (s, j) -> s + w[cast(i * (i + 1) div 2 AS int) + j] * (x[j] - m[j])), 2))"""))


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean and covariance of ``x`` per group; variances get a floor, so that equal documents do no harm."""
    floors = list(FEATURES.values())
    covariances = [
        f"covar_pop(x[{i}], x[{j}])" + (f" + {floors[i] ** 2}D" if i == j else "") for i in _AXES for j in _AXES
    ]
    return rows.groupBy("cell").agg(
        F.expr(f"array({', '.join(f'avg(x[{i}])' for i in _AXES)})").alias("m"),
        F.expr(f"array({', '.join(covariances)})").alias("c"),
    )


def _refitted(used: DataFrame, centre: DataFrame) -> DataFrame:
    """Estimates from the core of each group, the texts closest to ``centre``."""
    near = _with_distance(used.join(centre, "cell")).select("cell", "x", "distance")
    limits = near.groupBy("cell").agg(F.expr(f"percentile_approx(distance, {CORE_SHARE})").alias("limit"))
    return _whitened(_estimates(near.join(limits.checkpoint(), "cell").where("distance <= limit"))).checkpoint()


def _scales(near: DataFrame) -> DataFrame:
    """Factor ``s`` per group that brings the median distance to that of normal values; estimates of a core are too tight."""
    scale = F.greatest(F.lit(1.0), F.expr("percentile_approx(distance, 0.5)") / _MEDIAN)
    return near.groupBy("cell").agg(scale.alias("s")).checkpoint()


def judge(
    docs: DataFrame, text: str = "text", groups: Sequence[str] = ("lang", "source"), keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns, the text statistics, ``base_failed``, ``distance`` and ``kept`` for every row.

    ``base_failed`` marks texts of fewer than 20 words and texts with more than
    30 % of their words in repeated runs. ``kept`` is false for those and for
    outliers: texts whose squared robust distance passes the cutoff. ``groups``
    go from wide to narrow: texts of a group with fewer than 25 are compared
    with all that share the columns before the last. Null and empty texts fail
    and have no distance. Nulls in group columns form groups of their own, and
    repeated rows are judged alike. The statistics are stored
    once in the shared run folder, since every refit reads them.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    named = [F.col(quoted(c)).alias(f"g{i}") for i, c in enumerate(groups)]
    kept = docs.select(
        *[F.col(quoted(c)).alias(f"k{i}") for i, c in enumerate(keep)], F.col(quoted(text)).alias("t"),
        F.to_json(F.struct(*named)).alias("own"), F.to_json(F.struct(F.lit(1).alias("wide"), *named[:-1])).alias("wide"),
    )
    ids = [f"k{i}" for i in range(len(keep))]
    path = run_folder(spark, "text-statistics")
    repetition_statistics(kept, "t", [*ids, "own", "wide"]).write.parquet(path)
    stored = spark.read.parquet(path)
    vector = F.when(F.col("n_words") > 0, F.expr(f"array({', '.join(FEATURES)})"))
    rows = stored.withColumn("x", vector)

    sizes = rows.where("x IS NOT NULL").groupBy("own", "wide").count().withColumn("tiny", F.col("count") < LEAST_TEXTS)
    sizes = sizes.drop("count").checkpoint()
    # Texts count for their own group if it is large enough, and for the wider one if that has to judge tiny groups.
    wider = sizes.where("tiny").select("wide").distinct()
    used = rows.where("x IS NOT NULL").select("own", "wide", "x")
    used = used.join(sizes.where("NOT tiny"), ["own", "wide"], "left_semi").select(F.col("own").alias("cell"), "x").union(
        used.join(wider, "wide", "left_semi").select("wide", "x")
    )
    medians = ", ".join(f"percentile_approx(x[{i}], 0.5)" for i in _AXES)
    spread = ", ".join(f"{f * f}D" if i == j else "0D" for i, f in enumerate(FEATURES.values()) for j in _AXES)
    centre = used.groupBy("cell").agg(F.expr(f"array({medians})").alias("m")).withColumn("c", F.expr(f"array({spread})"))
    centre, settled = _refitted(used, _whitened(centre).checkpoint()), False
    while not settled:
        before = centre.select("cell", F.col("v").alias("before"))
        centre = _refitted(used, centre)
        settled = centre.join(before, "cell").where(F.col("v") < F.col("before") - SETTLED).isEmpty()
    near = _with_distance(used.join(centre, "cell")).select("cell", "x", "distance")
    regular = near.join(_scales(near), "cell").where(F.col("distance") <= REGULAR * F.col("s"))
    centre = _whitened(_estimates(regular)).checkpoint()
    scale = _scales(_with_distance(used.join(centre, "cell")))

    judges = rows.join(sizes, ["own", "wide"], "left").withColumn("cell", F.when(F.col("tiny"), F.col("wide")).otherwise(F.col("own")))
    judged = _with_distance(judges.join(centre.join(scale, "cell"), "cell", "left"))
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    judged = judged.withColumns(
        {"distance": F.col("distance") / F.col("s"), "base_failed": (F.col("n_words") < MIN_WORDS) | repeated}
    )
    outlier = F.coalesce(F.col("distance") > CUTOFF, F.lit(False))
    return judged.select(
        *[F.col(k).alias(c) for k, c in zip(ids, keep, strict=True)],
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & ~outlier).alias("kept"),
    )
