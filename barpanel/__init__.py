"""barpanel: daily equity-bar analytics on Spark.

The library turns vendor price bars into a clean per-ticker panel, selects a
study universe, derives return, volume, trend, candlestick and statistical
features with forward targets, cuts histories into fixed-length training
samples and fits return models. Every step is a DataFrame transformation, so
Catalyst plans whole pipelines and the work scales with the cluster.

Packages:
    functions  Column helpers: the division rule, trailing-window statistics.
    sources    Table schemas and readers, CSV-line parsing, landing-file scans.
    operators  DataFrame -> DataFrame building blocks (series, features, ...).
    streaming  Structured Streaming forms of the daily ingest and merge.
    plans      Named jobs over a folder of tables, one per supported query.
"""

__version__ = "0.1.0"
