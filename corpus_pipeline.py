"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of ``documents``; the last adds token ids. ``run`` stores
every stage's result as Parquet in the shared run folder and reads it back, so
a failure repeats one stage and no plan grows over the whole pipeline.

Documents are identified by ``doc_id``. Null and empty texts fail the quality
rules and leave in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barpanel.config import run_folder
from barpanel.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from barpanel.llm.columns import free_name, quoted
from barpanel.llm.jobs import ranks_path, read


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject. Equal rows share their fate."""
    one, two = free_name(docs, "row_1"), free_name(docs, "row_2")
    columns = [F.col(quoted(c)) for c in docs.columns]
    keyed = docs.withColumns({one: F.xxhash64(*columns), two: F.xxhash64(*reversed(columns))})
    rejected = quality_rules.judge(keyed, keep=[one, two]).where("NOT kept").select(one, two)
    return keyed.join(rejected.hint("shuffle_hash"), [one, two], "left_anti").select(*columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines out of the texts and bring ``n_chars`` up to date."""
    cleaned = line_dedup.drop_shared_lines(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    changed = F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(*map(quoted, docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate component: that with the smallest id, or any if none has an id.

    Rows are numbered and stored first, since ids may be missing or repeated.
    """
    key, path = free_name(docs, "row_number"), run_folder(spark, "numbered-documents")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    found = simhash.near_duplicates(numbered, doc_id=key, shingle_words=3, max_bits=3)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(key).alias("row"))
    ids = numbered.select(key, rank.alias("rank"))
    kept = found.join(ids, key).groupBy("component_id").agg(F.min("rank").alias("rank")).select(F.col("rank.row").alias(key))
    return numbered.join(kept.hint("shuffle_hash"), key, "left_semi").select(*map(quoted, docs.columns))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    passages = decontamination.find_passages(docs.select(F.struct("*").alias("row"), "text"), read(spark, sf_dir, "benchmark"))
    return decontamination.contamination(passages).where("NOT contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document and their number."""
    return byte_bpe.encode(docs, ranks_path())


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", remove_shared_lines),
    ("simhash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-level bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
