"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns a lazy DataFrame.

The jobs apply the operators of this package with their production parameters
and add digests of long results, by which two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barpanel.config import run_folder
from barpanel.llm import (
    byte_bpe,
    decontamination,
    exact_copies,
    language_model,
    line_dedup,
    page_text,
    personal_data,
    quality_classifier,
    quality_rules,
    ranked_search,
    simhash,
    word_pieces,
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is in one of several fixed random parts, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def remove_shared_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that recur across sites, with line counts."""
    return line_dedup.drop_shared_lines(read(spark, root, "documents"))


def near_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    docs, held_out = read(spark, root, "documents"), _held_out(7, 2)
    model = language_model.fit(docs.where(~held_out))
    scored = language_model.score(docs, model).withColumnRenamed("unigram_score", "base_score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def count_word_pieces_job(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy longest-match pieces of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return word_pieces.count_tokens(docs, byte_bpe.read_ranks(ranks_path())).drop("text")


def find_personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the base spans."""
    found = personal_data.find(read(spark, root, "documents"))
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.stop)), ',')"
    base = "filter(spans, s -> s.strict)"
    counts = [
        F.expr(f"size(filter(spans, s -> s.strict AND s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )


def judge_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge(read(spark, root, "documents"))


def extract_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read(spark, root, "pages"), keep=["page_id", "url"])


def encode_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = byte_bpe.encode(read(spark, root, "documents"), ranks_path(), keep=["doc_id"], decode=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def classify_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a classifier fitted on four fifths of the labels."""
    docs, held_out = read(spark, root, "documents"), _held_out(5, 0)
    model = quality_classifier.train(docs, read(spark, root, "labels").where(~held_out))
    scored = quality_classifier.score(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def find_contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    passages = decontamination.find_passages(
        read(spark, root, "documents"), read(spark, root, "benchmark"), keep=["doc_id"]
    )
    return decontamination.contamination(passages).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.expr("filter(matches, m -> NOT m.exact)").alias("near_matches"),
    )


def find_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document, and whether it is the one that stays."""
    finder = exact_copies.CopyFinder(spark, f"{root}/documents.parquet", run_folder(spark, "exact-copies"))
    finder.update()
    return finder.copies().select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def rank_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))
