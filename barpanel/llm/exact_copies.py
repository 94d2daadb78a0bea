"""Find documents with equal texts, as a stream whose state never expires.

Each run takes the files that have arrived since the last one. For every text
digest the keyed state holds how many documents have it, and the identifier and
place (file and row) of the one that stays. The state lives in RocksDB on the
executors' disks with checkpoints in the shared folder, so it may outgrow memory
and a lost executor loses nothing.

A digest that occurs again is a hit, and the hits' whole texts are compared
before they count as copies: texts that share a digest but differ form groups
of their own.

Equal digests are merged before every shuffle. Groups with a noticeable share of
all rows, of which there can only be a few, are joined by broadcast, so no task
receives a hot group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barpanel.config import has_data_files, run_folder
from barpanel.llm.columns import quoted

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Many small stores: share their memory, and reserve no disk ahead of need.
STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# A group above one part in this many of all rows is hot; so there are at most this many hot groups.
HOT_PARTS = 10_000
# Digests that may travel to the rows, about 20 MB; more are joined by shuffles.
BROADCAST_ROWS = 200_000

GROUP = "digest binary, stays struct<id: {id}, file: string, row: bigint>, size bigint"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def unchanged(text: Column) -> Column:
    return text


class CopyFinder:
    """Copies among the Parquet files of ``source`` (a folder or one file), with state and results under the folder ``state``.

    ``normalise`` maps the text column to what must be equal; null texts count
    as empty. Of equal texts, the row with the greatest ``doc_id`` stays (a null
    is the least); of repeated ids, the one stored last. Other columns of the
    source are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state: str,
        doc_id: str = "doc_id",
        text: str = "text",
        normalise: Callable[[Column], Column] = unchanged,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark, self.source, self.state = spark, source.rstrip("/"), state
        self.schema = spark.read.parquet(source).select(quoted(doc_id), quoted(text)).schema
        self.id_type = self.schema[0].dataType.simpleString()
        self.columns = doc_id, text
        self.normalise, self.digest = normalise, digest

    def _rows(self, files: DataFrame) -> DataFrame:
        """``digest, text`` and ``at``, the identifier and place, of each row."""
        doc_id, text = (F.col(quoted(c)) for c in self.columns)
        whole = self.normalise(F.coalesce(text.cast("string"), F.lit("")))
        at = F.struct(
            doc_id.alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
        )
        return files.select(self.digest(whole).alias("digest"), whole.alias("text"), at.alias("at"))

    def _stored(self) -> DataFrame:
        return self._rows(self.spark.read.schema(self.schema).parquet(self.source))

    def update(self) -> None:
        """Take the new files into the state, each exactly once, also across failures."""
        # A stream reads a single file only if it is named by a pattern; this one matches the source alone.
        pattern = f"{self.source[:-1]}[{self.source[-1]}]"
        arriving = self._rows(self.spark.readStream.schema(self.schema).parquet(pattern))
        groups = arriving.groupBy("digest").agg(F.max("at").alias("stays"), F.count(F.lit(1)).alias("size"))

        def store(batch: DataFrame, number: int) -> None:
            batch.write.mode("overwrite").parquet(f"{self.state}/groups/batch={number}")

        conf = {STATE_STORE: ROCKSDB} | STORE_OPTIONS
        before = {k: self.spark.conf.get(k, None) for k in conf}
        for k, v in conf.items():
            self.spark.conf.set(k, v)
        try:
            query = (
                groups.writeStream.outputMode("update")
                .foreachBatch(store)
                .option("checkpointLocation", f"{self.state}/stream")
                .trigger(availableNow=True)
                .start()
            )
        finally:
            for k, v in before.items():
                self.spark.conf.unset(k) if v is None else self.spark.conf.set(k, v)
        query.awaitTermination()

    def groups(self) -> DataFrame:
        """``digest, stays, size`` of every distinct digest, as the state last gave it out."""
        if not has_data_files(self.spark, f"{self.state}/groups"):
            return self.spark.createDataFrame([], GROUP.format(id=self.id_type))
        stored = self.spark.read.schema(GROUP.format(id=self.id_type) + ", batch int").parquet(f"{self.state}/groups")
        if stored.agg(F.max("batch")).first()[0] == 0:
            return stored.drop("batch")
        newest = F.max_by(F.struct("stays", "size"), "batch").alias("g")
        return stored.groupBy("digest").agg(newest).select("digest", "g.*")

    def copies(self) -> DataFrame:
        """``id, keep_id, group_size, kept, digest`` of every row; exactly one row of each group is kept."""
        groups = self.groups()
        total = groups.agg(F.sum("size")).first()[0] or 0
        repeated = groups.where("size > 1")
        rows = self._stored()
        if repeated.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
            hits = rows.join(F.broadcast(repeated.select("digest")), "digest", "left_semi")
        else:
            hits = _with_groups(rows, repeated.select("digest", "size"), total)
        split = self._collisions(hits)
        found = _with_groups(rows.drop("text"), groups, total)
        if split is not None:
            mixed = split.select("digest").distinct()
            texts = rows.join(mixed, "digest", "left_semi")
            own = texts.groupBy("digest", "text").agg(F.max("at").alias("stays"), F.count(F.lit(1)).alias("size"))
            found = found.join(mixed, "digest", "left_anti").unionByName(texts.join(own, ["digest", "text"]).drop("text"))
        return found.select(
            F.col("at.id").alias("id"),
            F.col("stays.id").alias("keep_id"),
            F.col("size").alias("group_size"),
            (F.col("at") == F.col("stays")).alias("kept"),
            "digest",
        )

    def _collisions(self, hits: DataFrame) -> DataFrame | None:
        """Digests of hits whose whole texts are not all equal; ``None`` if there are none, as is usual."""
        texts = hits.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n"))
        mixed = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest")
        path = run_folder(self.spark, "collisions")
        mixed.write.parquet(path)
        mixed = self.spark.read.schema("digest binary").parquet(path)
        return None if mixed.isEmpty() else mixed


def _with_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Each row with the group of its digest; hot groups, at most ``HOT_PARTS``, travel to the rows."""
    hot = groups.where(F.col("size") * HOT_PARTS > total)
    rest = groups.where(F.col("size") * HOT_PARTS <= total)
    others = rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti")
    return rows.join(F.broadcast(hot), "digest").unionByName(others.join(rest, "digest"))
