"""Helpers the corpus operators share: written tables, bounded joins and Arrow rows."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lodestar.sources.warehouse import new_warehouse_root

#: A side joined by broadcast may hold at most so many rows and bytes of payload.
BROADCAST_ROWS = 400_000
BROADCAST_BYTES = 32 << 20


_MADE: list[str] = []


def written(df: DataFrame, name: str, intermediate: bool = True) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it read back.

    Cuts the lineage: a lost executor costs a reread of files, not a new run
    of everything before them. An ``intermediate`` table goes where
    ``intermediate_tables`` ends.
    """
    path = new_warehouse_root(df.sparkSession, name)
    if intermediate:
        _MADE.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the intermediate tables that operators wrote in it.

    Results read from them, so write what you want to keep before the block ends.
    """
    before = len(_MADE)
    try:
        yield
    finally:
        for path in _MADE[before:]:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        del _MADE[before:]


def join_shuffled(rows: DataFrame, side: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two tables that grow with the corpus, neither of which may be broadcast.

    Spark estimates a table from the size of its files. Compressed columns and exploded
    arrays hold many times that, which would all pass through the driver.
    """
    return rows.join(side.hint("merge"), on, how)


def join_small(rows: DataFrame, side: DataFrame, condition, payload: Column | None = None) -> DataFrame:
    """Left join that broadcasts ``side`` only when its measured size allows it.

    Beyond the bound the same join shuffles, where adaptive execution splits
    skewed partitions. ``payload`` is the size in bytes of what may be long in a row of ``side``.
    """
    size = F.lit(0) if payload is None else F.sum(payload)
    n, held = side.agg(F.count(F.lit(1)), size).first()
    small = n <= BROADCAST_ROWS and (held or 0) <= BROADCAST_BYTES
    return rows.join(F.broadcast(side), condition, "left") if small else join_shuffled(rows, side, condition, "left")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def give_back_memory() -> None:
    """Return freed memory to the system: workers outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts, so that few texts are copied at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    give_back_memory()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = (total + words[j : j + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
}


def arrow_batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of the flat columns that ``ddl`` declares."""
    fields = [x.split() for x in ddl.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(fields)
    made = [pa.array(x, _ARROW[kind]) for x, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(made, [name for name, _ in fields])


def per_text(
    df: DataFrame, keep: list[str], text: str, row: Callable[..., tuple], ddl: str, also: list[str] | None = None
) -> DataFrame:
    """Apply ``row`` to each text; returns the ``keep`` columns and what it yields.

    ``ddl`` declares the added flat columns ("name type, name type"). ``row``
    gets the text as UTF-8 bytes, then the values of the ``also`` columns.
    Only one Arrow batch and its small results are held at a time.
    """
    also = also or []
    source = df.select(*[df[c] for c in keep], df[text].alias("_text"), *[df[c] for c in also])
    added = StructType.fromDDL(ddl).fields
    schema = StructType([StructField(c, df.schema[c].dataType) for c in keep] + added)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rest = [c.to_pylist() for c in batch.columns[len(keep) + 1 :]]
            made = arrow_batch([row(*x) for x in zip(utf8(batch.column(len(keep))), *rest, strict=True)], ddl)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made.columns], names)

    return source.mapInArrow(run, schema)
