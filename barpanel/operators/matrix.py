"""The feature matrix: one wide row per universe ticker and date.

Conceptually the matrix is the price-action block left-joined on (ticker,
date) to the other four feature blocks and the targets, each block having
already dropped its incomplete rows. So a block that drops a row leaves all
of that block's columns NULL on it, and ``ret_1d`` and ``true_range`` come
from the price-action block.

The implementation never joins. Every column is computed once over the
unfiltered series in one windowed pass; each block gets a completeness flag,
an incomplete block is blanked, and the price-action flag decides which rows
exist. This is one exchange on ticker instead of five sort-merge joins, and
the universe filter runs first, before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barpanel.operators.features import BLOCK_ORDER, BLOCKS, compute_blocks, complete
from barpanel.operators.frames import channel_columns
from barpanel.sources.tables import BAR_COLUMNS


def matrix_columns() -> list[str]:
    """Output columns: bar columns, then each block's own columns in block order."""
    cols = list(BAR_COLUMNS)
    for name in BLOCK_ORDER:
        cols += [c for c in BLOCKS[name] if c not in cols]
    return cols


def feature_matrix(series: DataFrame, channels: bool = False) -> DataFrame:
    """Fuse the six blocks over a (universe-restricted) series.

    Rows are those the price-action block keeps. On each row, a block's own
    columns are filled only when that block keeps the row too. With
    ``channels=True`` the backward-looking framing channels, computed over the
    whole series, stand before the targets.
    """
    extra = channel_columns(causal=True) if channels else {}
    raw = compute_blocks(series.withColumns(extra) if extra else series, BLOCK_ORDER)
    # One completeness flag per block, computed once and referenced by name.
    flagged = raw.withColumns(
        {f"_ok_{name}": complete(raw, BAR_COLUMNS + BLOCKS[name]) for name in BLOCK_ORDER if name != "targets"}
    )
    owner: dict[str, str] = {}
    for name in BLOCK_ORDER:
        for c in BLOCKS[name]:
            owner.setdefault(c, name)
    out = []
    columns = matrix_columns()
    first_target = columns.index(BLOCKS["targets"][0])
    for c in columns[:first_target] + list(extra) + columns[first_target:]:
        block_name = owner.get(c)
        if block_name is None or block_name in ("price_action", "targets"):
            out.append(f"`{c}`")
        else:
            out.append(f"CASE WHEN `_ok_{block_name}` THEN `{c}` END AS `{c}`")
    return flagged.where(F.col("_ok_price_action")).selectExpr(*out)


def merge_blocks(blocks: list[DataFrame], keys: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """Left-join stored blocks on ``keys``; the first block decides which rows exist.

    A later block's columns that an earlier block already has are dropped
    first, so the first occurrence wins (``ret_1d`` and ``true_range`` come
    from the first block that has them). For blocks computed in the same job,
    :func:`feature_matrix` gives the same result in one windowed pass.
    """
    out = blocks[0]
    for b in blocks[1:]:
        shared = [c for c in b.columns if c in out.columns and c not in keys]
        out = out.join(b.drop(*shared), list(keys), "left")
    return out


def latest_rows(df: DataFrame, columns: list[str], key: str = "ticker", order: str = "date") -> DataFrame:
    """For each ``key``, the row with the greatest ``order`` value, projected to ``columns``.

    A ``max`` over a struct led by the order column: an aggregate with a
    map-side partial step, which reuses a by-ticker partitioning when the
    input already has one.
    """
    rest = [c for c in columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_latest")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in [order] + rest]
    ).select(*columns)


def freshness_check(block_rows: DataFrame, matrix_rows: DataFrame) -> DataFrame:
    """One row comparing the latest date of a block with the latest date of the matrix.

    ``stale`` is false when the two are equal or both NULL, true otherwise:
    the matrix lost the newest day (for instance through the universe).
    """
    # One aggregate over the union of both date columns; no join needed.
    both = block_rows.select(
        F.col("date").alias("block_date"), F.lit(None).cast("date").alias("matrix_date")
    ).unionByName(
        matrix_rows.select(
            F.lit(None).cast("date").alias("block_date"), F.col("date").alias("matrix_date")
        )
    )
    return both.agg(
        F.max("block_date").alias("block_last"), F.max("matrix_date").alias("matrix_last")
    ).select(
        "block_last",
        "matrix_last",
        (~F.col("block_last").eqNullSafe(F.col("matrix_last"))).alias("stale"),
    )


def block_coverage(series: DataFrame) -> DataFrame:
    """Per ticker: series rows and how many rows each feature block keeps.

    Explains the matrix's blank blocks (warm-up rows, halts, flat bars, NULLs)
    ticker by ticker, from one windowed pass and one aggregate that reuses its
    by-ticker partitioning.
    """
    raw = compute_blocks(series, BLOCK_ORDER)
    counts = [F.count(F.lit(1)).alias("series_rows")]
    for name in BLOCK_ORDER:
        if name != "targets":
            counts.append(F.count_if(complete(raw, BAR_COLUMNS + BLOCKS[name])).alias(f"{name}_rows"))
    return raw.groupBy("ticker").agg(*counts)
