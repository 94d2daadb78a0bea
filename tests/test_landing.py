"""Daily merges, metric appends and CSV parsing on small built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barpanel.operators import merge as mg
from barpanel.plans import landing
from barpanel.sources import csv_lines
from barpanel.sources.tables import BAR_COLUMNS, LANDED_SCHEMA, METRICS_COLUMNS, RAW_LINES_SCHEMA
from barpanel.streaming.daily_merge import apply_deliveries
from panel_rows import bars_df


def landed_df(spark, rows):
    """Rows ``(file_name, landed_at, ticker, date, close)`` with other values derived."""
    out = []
    for f, at, t, d, c in rows:
        day = dt.date.fromisoformat(d)
        out.append((f, at, t, day, c, c, c, c, 100.0, c, c, day))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def test_repeated_row_and_row_at_mark(spark):
    base = bars_df(spark, [("A", "2024-12-31", 1, 1, 1, 1.0, 100)])
    t = dt.datetime(2025, 1, 3, 1, 0)
    landed = landed_df(
        spark,
        [
            ("bars_2025-01-02.parquet", t, "A", "2025-01-02", 2.0),
            ("bars_2025-01-02.parquet", t, "A", "2025-01-02", 2.0),
            ("bars_2025-01-02.parquet", t, "A", "2024-12-31", 9.0),
            ("bars_2025-01-02.parquet", t + dt.timedelta(days=1), "A", "2025-01-02", 2.0),
            ("bars_2024-12-30.parquet", t, "A", "2025-01-03", 3.0),
        ],
    )
    out = mg.refresh_bars(base, landed)
    assert out.count() == 2
    assert sorted(r["close"] for r in out.collect()) == [1.0, 2.0]


def test_bad_file_name_fails(spark):
    base = bars_df(spark, [("A", "2024-12-31", 1, 1, 1, 1.0, 100)])
    landed = landed_df(spark, [("bars_latest.parquet", dt.datetime(2025, 1, 3), "A", "2025-01-02", 2.0)])
    with pytest.raises(Exception, match="no YYYY-MM-DD date"):
        mg.refresh_bars(base, landed).collect()


def test_empty_base_takes_everything_and_rerun_adds_nothing(spark, scratch):
    table = f"{scratch}/bars"
    t = dt.datetime(2025, 1, 3)
    landed = landed_df(
        spark,
        [("bars_2025-01-02.parquet", t, "A", "2025-01-02", 2.0), ("bars_2025-01-03.parquet", t, "A", "2025-01-03", 3.0)],
    )
    assert landing.run_refresh_bars(spark, table, landed) == 2
    assert landing.run_refresh_bars(spark, table, landed) == 0
    assert spark.read.parquet(table).count() == 2


def test_metric_append_rules(spark, scratch):
    schema = ", ".join(f"{c} {'string' if c == 'ticker' else 'date' if c in ('date', 'lastupdated') else 'double'}" for c in METRICS_COLUMNS)
    row = lambda d: ("A", dt.date.fromisoformat(d), dt.date.fromisoformat(d), 1.0, 1.0, 1.0, 1.0, None, 1.0, 1.0)
    base = spark.createDataFrame([row("2025-06-20")], schema)
    updates = spark.createDataFrame([row("2025-06-20"), row("2025-06-23"), row("2025-06-23")], schema)
    assert mg.append_metrics(base, updates).count() == 3
    with pytest.raises(ValueError):
        mg.append_metrics(base.limit(0), updates)
    path = f"{scratch}/metrics"
    base.write.parquet(path)
    assert landing.run_append_metrics(spark, path, updates) == 2
    assert landing.run_append_metrics(spark, path, updates) == 0


def brute_force_merge(base_mark, deliveries):
    """Apply deliveries one by one, in landing order, as the definition states."""
    mark = base_mark
    appended = []
    for _, rows in sorted(deliveries.items()):
        fresh = sorted({r for r in rows if mark is None or r[1] > mark})
        appended += fresh
        if fresh:
            mark = max([mark] + [r[1] for r in fresh] if mark else [r[1] for r in fresh])
    return sorted(appended)


def test_stream_merge_matches_sequential_definition(spark):
    t0 = dt.datetime(2025, 1, 1)
    spec = [
        # (landed_at offset hours, file, ticker, date, close)
        (1, "bars_2025-01-02.parquet", "A", "2025-01-02", 1.0),
        (1, "bars_2025-01-02.parquet", "A", "2025-01-02", 1.0),
        (2, "bars_2025-01-03.parquet", "A", "2025-01-03", 2.0),
        (2, "bars_2025-01-03.parquet", "B", "2025-01-03", 2.5),
        (3, "bars_2025-01-02.parquet", "A", "2025-01-02", 1.1),
        (4, "bars_2025-01-06.parquet", "A", "2025-01-06", 3.0),
        (5, "bars_2025-01-05.parquet", "B", "2025-01-05", 4.0),
        (5, "bars_2025-01-07.parquet", "A", "2025-01-07", 5.0),
        (6, "bars_2025-02-03.parquet", "A", "2025-01-04", 6.0),
    ]
    rows = [(f, t0 + dt.timedelta(hours=h), t, d, c) for h, f, t, d, c in spec]
    got = sorted((r["ticker"], str(r["date"]), r["close"]) for r in apply_deliveries(landed_df(spark, rows), dt.date(2024, 12, 31)).collect())
    deliveries = {}
    for f, at, t, d, c in rows:
        deliveries.setdefault((at, f), []).append((t, d, c))
    expected = [(t, d, c) for t, d, c in brute_force_merge("2024-12-31", deliveries)]
    assert got == sorted(expected)


# Made-up CSV lines for the parser tests; values are invented.
LINES = [
    ("d1.csv", 1, "ticker,date,open,high,low,close,volume,closeadj,closeunadj,lastupdated"),
    ("d1.csv", 2, "NA,2025-06-24,1,2,0.5,1.5,100,1.5,1.5,2025-06-24"),
    ("d1.csv", 3, '"QQ",2025-06-24,1,2,0.5,1.5,,1.5,1.5,2025-06-25'),
    ("d1.csv", 4, "BAD,2025/06/24,1,2,0.5,1.5,100,1.5,1.5,2025-06-24"),
    ("d1.csv", 5, "BAD,2025-06-24,N/A,2,0.5,1.5,100,1.5,1.5,2025-06-24"),
    ("d1.csv", 6, "BAD,2025-06-24,1,2,0.5,1.5,100"),
    ("d1.csv", 7, ",2025-06-24,1,2,0.5,1.5,100,1.5,1.5,2025-06-24"),
    ("d1.csv", 8, "NA,2025-06-24,1,2,0.5,1.5,100,1.5,1.5,2025-06-24"),
    ("d1.csv", 9, ""),
    ("d2.csv", 1, "date,ticker,open,high,low,close,volume,closeadj,closeunadj,lastupdated\r"),
    ("d2.csv", 2, "2025-06-25,zz,1,2,0.5,1.5,100,1.5,1.5,2025-06-25\r"),
    ("d2.csv", 3, "2025-02-30,ZZ,1,2,0.5,1.5,100,1.5,1.5,2025-06-25\r"),
]


def test_csv_parsing_rules(spark):
    parsed, bad = csv_lines.parse_csv_lines(spark.createDataFrame(LINES, RAW_LINES_SCHEMA))
    good = {(r["file_name"], r["line_no"]): r for r in parsed.collect()}
    assert sorted(good) == [("d1.csv", 2), ("d1.csv", 3), ("d1.csv", 8), ("d2.csv", 2)]
    assert good[("d1.csv", 2)]["ticker"] == "NA"
    assert good[("d1.csv", 3)]["ticker"] == "QQ" and good[("d1.csv", 3)]["volume"] is None
    assert good[("d2.csv", 2)]["ticker"] == "zz" and str(good[("d2.csv", 2)]["date"]) == "2025-06-25"
    assert sorted((r["file_name"], r["line_no"]) for r in bad.collect()) == [
        ("d1.csv", 4), ("d1.csv", 5), ("d1.csv", 6), ("d1.csv", 7), ("d2.csv", 3)
    ]


def test_csv_ingest_twice_adds_nothing(spark, scratch):
    lines = spark.createDataFrame(LINES, RAW_LINES_SCHEMA)
    out, bad = f"{scratch}/parsed", f"{scratch}/quarantine"
    assert landing.run_ingest_daily_csv(spark, lines, out, bad) == 4
    assert landing.run_ingest_daily_csv(spark, lines, out, bad) == 0
    assert spark.read.parquet(out).count() == 4
    assert spark.read.parquet(bad).count() == 5


def test_csv_stream_restart_neither_skips_nor_repeats(spark, scratch):
    from barpanel.streaming import csv_ingest

    lines = spark.createDataFrame(LINES, RAW_LINES_SCHEMA)
    landing_dir, out, bad, ckpt = (f"{scratch}/{p}" for p in ("landing", "out", "bad", "ckpt"))
    lines.where(F.col("file_name") == "d1.csv").coalesce(1).write.mode("append").parquet(landing_dir)
    csv_ingest.start_csv_ingest(spark, landing_dir, out, bad, ckpt).awaitTermination()
    lines.where(F.col("file_name") == "d2.csv").coalesce(1).write.mode("append").parquet(landing_dir)
    csv_ingest.start_csv_ingest(spark, landing_dir, out, bad, ckpt).awaitTermination()
    got = csv_ingest.read_ingested(spark, out)
    expected = csv_lines.ingest_daily_csv(lines)
    assert got.count() == 4
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_daily_update_rerun_is_noop(spark, scratch):
    lines = spark.createDataFrame(LINES, RAW_LINES_SCHEMA)
    table = f"{scratch}/bars"
    bars_df(spark, [("NA", "2025-06-23", 1, 1, 1, 1.0, 1)]).write.parquet(table)
    assert landing.run_daily_update(spark, lines, table, f"{scratch}/q") == 3
    assert landing.run_daily_update(spark, lines, table, f"{scratch}/q") == 0
    assert spark.read.parquet(table).select(*BAR_COLUMNS).count() == 4


def test_reload_csv_tables_keeps_going_and_keeps_old_table(spark, scratch):
    import os

    from barpanel.sources.csv_tables import reload_csv_tables

    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    # Made-up side tables for this test.
    with open(os.path.join(folder, "Sectors.CSV"), "w") as fh:
        fh.write("ticker,weight\nNA,0.5\nQQ,1.5\n")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("ignored\n")
    report = {r["table"]: r for r in reload_csv_tables(spark, folder, os.path.join(scratch, "tables")).collect()}
    assert report["sectors"]["rows"] == 2 and report["sectors"]["error"] is None
    assert spark.table("sectors").where("ticker = 'NA'").count() == 1
    # Replace the file with a broken one: the reload reports it, the old table stays.
    with open(os.path.join(folder, "Sectors.CSV"), "w") as fh:
        fh.write('ticker,weight\n"NA,0.5\nQQ,1.5,9,9\n')
    report = {r["table"]: r for r in reload_csv_tables(spark, folder, os.path.join(scratch, "tables")).collect()}
    assert report["sectors"]["error"] is not None
    assert spark.table("sectors").count() == 2
