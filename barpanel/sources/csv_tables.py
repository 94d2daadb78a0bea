"""Reload ad hoc CSV side tables into the catalog.

Every ``*.csv`` file in a folder (any letter case) replaces the catalog table
named after its lower-cased file stem. Types are inferred, since these are
ad hoc tables with no declared schema. Each file is read and checkpointed
before its table is replaced, so a file that fails to parse never destroys
the table it would have replaced, and one failure does not stop the others.

The loop runs over files, not rows: each file is read by a distributed scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barpanel.config import checkpoint_root

RESULT_SCHEMA = "table string, rows bigint, error string"


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly inside ``folder``, any case, sorted.

    A folder of that name counts as one table, as Spark writes them.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.lower().endswith(".csv"):
            out.append(status.getPath().toString())
    return sorted(out)


def table_name(path: str) -> str:
    """Catalog name of a CSV file: its lower-cased stem."""
    return os.path.splitext(os.path.basename(path))[0].lower()


def reload_csv_tables(spark: SparkSession, folder: str, table_root: str) -> DataFrame:
    """Replace one catalog table per CSV file; return ``(table, rows, error)`` per file.

    Tables are stored as Parquet under ``table_root/<name>`` and registered in
    the session catalog under ``<name>``.
    """
    checkpoint_root(spark)
    results = []
    for path in list_csv_files(spark, folder):
        name = table_name(path)
        try:
            staged = (
                spark.read.option("header", "true")
                .option("inferSchema", "true")
                .option("mode", "FAILFAST")
                .csv(path)
                .checkpoint()
            )
            rows = staged.count()
            staged.write.mode("overwrite").option("path", os.path.join(table_root, name)).saveAsTable(name)
            results.append((name, rows, None))
        except Exception as err:  # one bad file must not stop the others
            results.append((name, None, f"{type(err).__name__}: {str(err).splitlines()[0][:300]}"))
    return spark.createDataFrame(results, RESULT_SCHEMA)
