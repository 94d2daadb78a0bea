"""Shared helpers: batch-wise text functions and the rule for clashing column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text handed to a function at a time; long documents make short chunks.
CHUNK_BYTES = 2 << 20

Chunk = list[bytes | None]


def other_columns(df: DataFrame, taken: Sequence[str]) -> list[str]:
    """Columns of ``df`` that keep their place beside new columns named ``taken`` (any case)."""
    names = {t.lower() for t in taken}
    return [c for c in df.columns if c.lower() not in names]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column is called so."""
    while len(other_columns(df, [name])) < len(df.columns):
        name += "_"
    return name


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def slices(batch: pa.RecordBatch, column: int, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose text stays near ``chunk_bytes`` (one row at least)."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start, size = 0, 0
    for i, n in enumerate(lengths):
        if size and size + n > chunk_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_columns(
    df: DataFrame,
    text: str,
    fields: Sequence[T.StructField],
    start: Callable[[], Callable[[Chunk], Sequence[pa.Array | list]]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns computed from the UTF-8 bytes of a text column, batch by batch.

    ``start`` runs once per task and returns the function that maps a list of
    texts (``None`` for null) to one array or list per field. ``keep`` names
    the input columns to return (default: all); one whose name is among the
    new fields gives way to the new column.
    """
    new = [f.name for f in fields]
    kept = other_columns(df if keep is None else df.select([F.col(quoted(c)) for c in keep]), new)
    types = {f.name: f for f in df.schema.fields}
    source = df.select(
        F.col(quoted(text)).cast("string").alias("t"), *[F.col(quoted(c)).alias(f"k{i}") for i, c in enumerate(kept)]
    )
    out = T.StructType(
        [T.StructField(f"k{i}", types[c].dataType) for i, c in enumerate(kept)]
        + [T.StructField(f"n{i}", f.dataType) for i, f in enumerate(fields)]
    )
    arrow = [_arrow_type(f.dataType) for f in fields]
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in slices(batch, 0):
                made = function(part.column(0).cast(pa.binary()).to_pylist())
                made = [a if isinstance(a, pa.Array) else pa.array(a, t) for a, t in zip(made, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], names=names)

    result = source.mapInArrow(run, out)
    return result.toDF(*kept, *new)


def map_texts(df: DataFrame, text: str, start: Callable[[], Callable[[Chunk], pa.RecordBatch]], schema: str) -> DataFrame:
    """Rows computed from a text column chunk by chunk, any number from each; chunks are twice as long, to merge more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in slices(batch, 0, 2 * CHUNK_BYTES):
                yield function(part.column(0).cast(pa.binary()).to_pylist())

    return df.select(F.col(quoted(text)).cast("string").alias("t")).mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
