"""How far features depart from their own past, year by year.

Each year's values of a feature become one quantile sketch, merged map-side, so
the shuffle carries a sketch per task, year and feature instead of the values.
The sketches of earlier years are then merged along the calendar, and both
sides are compared at a fixed number of their quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranks are off by about 0.001; groups of up to this many values are exact.
SKETCH_K = 2048
# Quantiles that stand for a distribution.
STEPS = 500


def feature_drift(matrix: DataFrame, features: list[str], k: int = SKETCH_K) -> DataFrame:
    """Per feature and calendar year: value counts, three quantiles and the drift against all earlier years.

    ``drift`` is the greatest difference, over all x, between the share of
    values at or below x in the year and in the years before it together: 0 for
    equal distributions, 1 for disjoint ones. It is NULL when either side has
    no value, and the quantiles when the year has none. Shares are off by less
    than 0.01. Infinities are the largest and smallest values; NaN counts as
    Infinity.
    """
    values = {f: F.nanvl(F.col(f).cast("double"), F.lit(float("inf"))) for f in features}
    years = matrix.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.struct(F.count(v).alias("n"), F.kll_sketch_agg_double(v, k).alias("now")).alias(f) for f, v in values.items()],
    )
    long = years.select(
        "year", "rows", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), f"{f}.n", f"{f}.now") for f in features]))
    )
    before = Window.partitionBy("feature").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    sides = long.withColumns(
        {"n_past": F.coalesce(F.sum("n").over(before), F.lit(0)), "past": F.kll_merge_agg_double("now").over(before)}
    )

    def quantiles(side: str, ranks: list[float]) -> Column:
        return F.kll_sketch_get_quantile_double(side, F.array(*map(F.lit, ranks)))

    def shares(side: str, share: int) -> Column:
        """A side's distribution as equal shares at its quantiles."""
        found = quantiles(side, [(i + 0.5) / STEPS for i in range(STEPS)])
        return F.transform(found, lambda x: F.struct(x.alias("x"), F.lit(share).alias("share")))

    reported = F.when(F.col("n") > 0, quantiles("now", [0.05, 0.5, 0.95]))
    points = sides.select(
        "feature", "year", "n", (F.col("rows") - F.col("n")).alias("nulls"), reported.alias("q"),
        F.inline_outer(
            F.when((F.col("n") > 0) & (F.col("n_past") > 0), F.concat(shares("now", 1), shares("past", -1)))
        ),
    )
    gap = F.abs(F.sum("share").over(Window.partitionBy("feature", "year").orderBy("x"))) / STEPS
    return (
        points.withColumn("gap", gap)
        .groupBy("feature", "year")
        .agg(*[F.first(c).alias(c) for c in ("n", "nulls", "q")], F.max("gap").alias("drift"))
        .select(
            "feature", "year", "n", "nulls",
            F.get("q", F.lit(0)).alias("p05"), F.get("q", F.lit(1)).alias("median"), F.get("q", F.lit(2)).alias("p95"),
            "drift",
        )
    )
