"""Loading rules on made-up lines, names and tickers that are easy to let through."""

from __future__ import annotations

import datetime as dt

import pytest

from barpanel.operators import merge
from barpanel.plans import universe
from barpanel.sources.csv_lines import parse_csv_lines
from panel_rows import bars_df

HEADER = "ticker,date,open,high,low,close,volume,closeadj,closeunadj,lastupdated"
GOOD = "AB,2025-01-02,1.5,2,1,1.5,100,1.5,1.5,2025-01-02"


def test_only_one_trailing_carriage_return_is_stripped(spark):
    lines = [HEADER + "\r", GOOD + "\r", GOOD + "\r\r", GOOD.replace("1.5,2", "1.5\r,2"), GOOD]
    frame = spark.createDataFrame([("f.csv", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    parsed, quarantine = parse_csv_lines(frame)
    assert sorted(r.line_no for r in parsed.collect()) == [2, 5]
    assert sorted(r.line_no for r in quarantine.collect()) == [3, 4]


@pytest.mark.parametrize("mark", [None, dt.date(2025, 6, 1)])
def test_an_undated_file_name_is_an_error(spark, mark):
    from pyspark.sql import functions as F

    landed = bars_df(spark, [("AB", "2025-01-02", 1, 1, 1, 1, 1)]).withColumn("file_name", F.lit("bars_latest.parquet"))
    with pytest.raises(ValueError, match="bars_latest"):
        merge.merge_delta(landed, mark)


def test_blanks_around_a_ticker_survive_the_universe_file(spark, tmp_path):
    path = str(tmp_path / "universe")
    universe.write_universe(spark.createDataFrame([(" AB ",), ("AB",)], "ticker string"), path)
    assert sorted(r.ticker for r in universe.read_universe(spark, path).collect()) == [" AB ", "AB"]
