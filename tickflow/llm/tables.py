"""Shared steps of the text operators: tables kept in the run folder, and Arrow batches cut to size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import run_dir

BATCH_BYTES = 8 << 20

#: For steps that make many small objects of each text: workers keep the memory that they once took.
SMALL_BATCH_BYTES = 1 << 20

#: Joined tables of narrow rows go to every executor up to this size, some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table once to the shared run folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor repeats one step and not the whole job.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most so many; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= rows else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def label_fold(doc_id, folds: int):
    """Fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        at, held = 0, 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        for i, length in enumerate(lengths):
            if held and held + length > size:
                yield batch.slice(at, i - at)
                at, held = i, 0
            held += int(length)
        if at < batch.num_rows:
            yield batch.slice(at)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()
