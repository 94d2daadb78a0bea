"""Parse downloaded daily CSV files, held as one row per physical line.

Input rows are ``(file_name, line_no, line)``. Line 1 of each file is its
header, whose names bind columns by name in any order (one vendor day puts
``date`` before ``ticker``). Every later non-empty line is a data row: one
trailing carriage return is stripped, the line is split on commas, and one
pair of surrounding double quotes is stripped from each field. The schema is
declared, never inferred, so the ticker ``NA`` stays a ticker.

A data row is valid when it has exactly as many fields as its header, the
``date`` and ``lastupdated`` fields are real ``YYYY-MM-DD`` dates, the ticker
is non-empty and every numeric field is empty (NULL) or a decimal number.
Invalid rows go to a quarantine with their file name, line number and text.

Everything is column expressions: the header of each file is joined to its
lines (headers are one row per file; the join broadcasts them once their
count is proven small) and fields are picked by header position, so files of
any size parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barpanel.sources.tables import BAR_COLUMNS

NUMERIC_FIELDS = ["open", "high", "low", "close", "volume", "closeadj", "closeunadj"]
DATE_FIELDS = ["date", "lastupdated"]
# A decimal number: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PARSED_COLUMNS = ["file_name", "line_no"] + BAR_COLUMNS


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"\z', "$1")


def _fields(line: Column) -> Column:
    return F.transform(F.split(_strip_cr(line), ",", -1), _unquote)


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed columns and a ``valid`` flag.

    Header lines and empty lines produce nothing.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", _fields(F.col("line")).alias("_header")
    )
    data = lines.where((F.col("line_no") > 1) & (_strip_cr(F.col("line")) != "")).withColumn(
        "_fields", _fields(F.col("line"))
    )
    joined = data.join(headers, "file_name", "left")

    raw = {name: _field(name) for name in ["ticker"] + DATE_FIELDS + NUMERIC_FIELDS}
    ok = F.col("_header").isNotNull() & (F.size("_fields") == F.size("_header"))
    ok = ok & F.coalesce(raw["ticker"] != "", F.lit(False))
    for d in DATE_FIELDS:
        ok = ok & F.coalesce(raw[d].rlike(DATE_PATTERN) & F.try_to_date(raw[d], "yyyy-MM-dd").isNotNull(), F.lit(False))
    for n in NUMERIC_FIELDS:
        ok = ok & raw[n].isNotNull() & ((raw[n] == "") | raw[n].rlike(DECIMAL_PATTERN))

    typed = {
        "ticker": raw["ticker"],
        "date": F.try_to_date(raw["date"], "yyyy-MM-dd"),
        "lastupdated": F.try_to_date(raw["lastupdated"], "yyyy-MM-dd"),
    }
    for n in NUMERIC_FIELDS:
        typed[n] = F.when(raw[n] != "", raw[n].try_cast("double"))
    return joined.select(
        "file_name",
        "line_no",
        "line",
        *[typed[c].alias(c) for c in BAR_COLUMNS],
        ok.alias("valid"),
    )


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)``: typed valid rows and the invalid lines as they were."""
    classified = classify_lines(lines)
    parsed = classified.where(F.col("valid")).select(*PARSED_COLUMNS)
    quarantine = classified.where(~F.col("valid")).select("file_name", "line_no", "line")
    return parsed, quarantine


def ingest_daily_csv(lines: DataFrame) -> DataFrame:
    """The typed, valid rows of downloaded CSV lines (see :func:`parse_csv_lines`)."""
    return parse_csv_lines(lines)[0]
