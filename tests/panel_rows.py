"""Rows built for the tests, and comparisons with SQL results."""

from __future__ import annotations

import datetime as dt
import glob
import os

from barpanel.sources.tables import BARS_SCHEMA


def bars_df(spark, rows):
    """Bars from tuples ``(ticker, date, open, high, low, close, volume[, closeadj, closeunadj, lastupdated])``."""
    full = []
    for r in rows:
        r = list(r)
        t, d, o, h, lo, c, v = r[:7]
        closeadj = r[7] if len(r) > 7 else c
        closeunadj = r[8] if len(r) > 8 else c
        lastupdated = r[9] if len(r) > 9 else d
        if isinstance(d, str):
            d = dt.date.fromisoformat(d)
        if isinstance(lastupdated, str):
            lastupdated = dt.date.fromisoformat(lastupdated)
        full.append((t, d, _f(o), _f(h), _f(lo), _f(c), _f(v), _f(closeadj), _f(closeunadj), lastupdated))
    return spark.createDataFrame(full, BARS_SCHEMA)


def _f(x):
    return None if x is None else float(x)


def weekdays(start: str, n: int) -> list[dt.date]:
    """``n`` consecutive Monday-to-Friday dates from ``start``."""
    d = dt.date.fromisoformat(start)
    out = []
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def clean_bars(spark, ticker: str, n: int, start: str = "2020-01-01", step: float = 0.5):
    """A clean zig-zag series of ``n`` weekday bars for ``ticker``."""
    rows = []
    for i, d in enumerate(weekdays(start, n)):
        c = 20.0 + (i % 7) * step + i * 0.01
        rows.append((ticker, d, c - 0.1, c + 0.3, c - 0.4, c, 1000.0 + 37 * (i % 5) + i))
    return bars_df(spark, rows)


def duck(root: str, sql: str):
    """Run ``sql`` in DuckDB with every table in ``root`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for f in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _text(v) -> str:
    """A comparable text form: NULL-like values agree, midnight timestamps read as dates."""
    import pandas as pd

    if v is None or (not isinstance(v, (list, tuple, dict)) and pd.isna(v)):
        return "<null>"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def assert_frames_match(spark_df, expected, keys, tol=1e-9):
    """Compare a Spark result with a pandas frame: same columns, rows and values (within ``tol``)."""
    import numpy as np
    import pandas as pd

    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    got = got.sort_values(keys).reset_index(drop=True)
    expected = expected.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], expected[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x = a.astype(float).to_numpy()
            y = b.astype(float).to_numpy()
            with np.errstate(invalid="ignore"):
                same = (x == y) | (np.isnan(x) & np.isnan(y)) | (np.abs(x - y) <= tol * np.maximum(1.0, np.abs(y)))
            assert same.all(), f"column {c}: {(~same).sum()} values differ"
        else:
            xs = a.map(_text).to_numpy()
            ys = b.map(_text).to_numpy()
            assert (xs == ys).all(), f"column {c} differs"
