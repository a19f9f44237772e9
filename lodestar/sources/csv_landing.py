"""Landed CSV extracts: header-by-name parsing of raw file text.

A record ends at LF or CRLF outside quotes; empty and white-space-only lines are
skipped; the first record is the header, matched to the entity's columns ignoring
case and edge white space in any order. Fields are comma separated, optionally
double-quoted with doubled quotes and line breaks inside. A field that is empty or
equals a missing-value token, quoted or not, is null; any other field keeps its
text, spaces included.

Small files come as one row each (``parse_csv_files``) and parse in parallel, as column
expressions. A file of any size can be read by many tasks (``read_csv_records``).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import is_null_token, strip_ws
from lodestar.sources.warehouse import new_warehouse_root
from lodestar.spec import EXOPLANETS, EntitySpec

# One field with its leading comma (a comma is prepended to every line, so no
# match is ever empty): a quoted field with doubled quotes inside, or any run
# of non-comma characters. Possessive repeats take no stack, however long a field is.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf',({_QUOTED}|[^,]*+)'
# One record: fields up to a line end. A quote counts only where it opens a whole field.
_WHOLE = rf'(?:{_QUOTED}(?=[,\r\n]|\z)|(?:[^,\r\n]|\r(?!\n))*+)'
_RECORD = rf'{_WHOLE}(?:,{_WHOLE})*+'


def _records(content: Column) -> Column:
    return F.filter(F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0)), lambda record: strip_ws(record) != "")


def split_fields(line: Column) -> Column:
    """The raw fields of one CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undouble inner ones."""
    quoted = field.startswith('"') & field.rlike(f"^{_QUOTED}$")
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def header_columns(header: Column) -> Column:
    """The field names of a header record, lower-cased and stripped; empty when there is none."""
    names = F.transform(split_fields(header), lambda f: F.lower(strip_ws(unquote(strip_ws(f)))))
    return F.when(header.isNull(), F.array().cast("array<string>")).otherwise(names)


def with_named_fields(rows: DataFrame, record: str, header: str, spec: EntitySpec) -> DataFrame:
    """The entity's columns of each record, found by their place in the header, instead of both.

    Fields are unquoted and nulled as an array: the same steps written out for every column
    make one generated method that is too long for the JVM to compile.
    """
    others = [c for c in rows.columns if c not in (record, header)]
    plain = F.transform(split_fields(F.col(record)), unquote)
    given = F.transform(plain, lambda f: F.when((f != "") & ~is_null_token(f), f))
    split = rows.select(*others, header, given.alias("_fields"))
    places = {name: F.array_position(header, F.lit(name)).cast("int") for name in spec.business}
    return split.select(*others, *[F.when(at > 0, F.try_element_at("_fields", at)).alias(name) for name, at in places.items()])


def lowercase_header(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """One row per file: its header's column names in lower case, in file order."""
    return files.select(id_col, header_columns(F.try_element_at(_records(F.col("content")), F.lit(1))).alias("columns"))


def parse_csv_files(files: DataFrame, spec: EntitySpec = EXOPLANETS, id_col: str = "file_id") -> DataFrame:
    """One row per data line: id, 1-based ``line_no`` and the columns as text."""
    # Records and header are worked out once for each file, below the explode.
    split = files.select(F.col(id_col), _records(F.col("content")).alias("_records"))
    headed = split.select(id_col, "_records", header_columns(F.try_element_at("_records", F.lit(1))).alias("_header"))
    data = F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    exploded = headed.select(F.col(id_col), "_header", F.posexplode(data).alias("_pos", "_record"))
    numbered = exploded.select(id_col, (F.col("_pos") + 1).cast("int").alias("line_no"), "_record", "_header")
    return with_named_fields(numbered, "_record", "_header", spec)


# What is known of a block of a file without the blocks before it: whether it turns quoted text
# into unquoted and back, and how many records start in it if it begins outside quotes or inside.
_SUMMARY = "file string, block long, turns int, outside long, inside long"
_PIECES = "file string, record_no long, part long, text string"


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], slice]]:
    """The rows of each file block in a batch, in order."""
    columns = [batch.column(c) for c in ("file", "block")]
    changes = [np.diff(c.dictionary_encode().indices.to_numpy()) != 0 for c in columns] if batch.num_rows else [[]]
    bounds = [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1).tolist(), batch.num_rows]
    for at, end in itertools.pairwise(bounds):
        if at < end:
            yield tuple(c[at].as_py() for c in columns), slice(at, end)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[str, int], list[int]] = {}
    for batch in batches:
        quotes, blank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("quotes", "blank"))
        for key, rows in _runs(batch):
            state = found.setdefault(key, [0, 0, 0])
            before = (state[0] + np.cumsum(quotes[rows]) - quotes[rows]) % 2
            for side in (0, 1):
                state[1 + side] += int(((before == side) & ~blank[rows]).sum())
            state[0] = int(state[0] + quotes[rows].sum()) % 2
    columns = list(zip(*((*key, *state) for key, state in found.items()), strict=True)) or [()] * 5
    kinds = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file", "block", "turns", "outside", "inside"])


def _pieces(entries: dict[tuple[str, int], tuple[int, int]]):
    """The records of each block with their lines joined, given how every block begins.

    ``part`` is null for a record that lies whole in its block, else the block this part of it is from.
    """

    def made(key: tuple[str, int], numbers, texts: pa.Array, broken: bool = False) -> pa.RecordBatch:
        part = pa.array([key[1]] * len(texts), pa.int64()) if broken else pa.nulls(len(texts), pa.int64())
        return pa.RecordBatch.from_arrays([pa.repeat(key[0], len(texts)), pa.array(numbers, pa.int64()), part, texts], ["file", "record_no", "part", "text"])

    def ended(key: tuple[str, int], number: int, texts: list[str], goes_on: bool = False) -> pa.RecordBatch:
        return made(key, [number], pa.array(["\n".join(texts)]), goes_on or number < entries[key][1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last record of a batch is kept back, as the next batch may go on with it.
        key, side, started, last, kept = None, 0, 0, -1, []
        for batch in batches:
            quotes, blank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("quotes", "blank"))
            for block, rows in _runs(batch):
                if block != key:
                    if kept:
                        yield ended(key, last, kept, side == 1)
                    key, (side, started), kept = block, entries[block], []
                    last = started - 1
                inside = (side + np.cumsum(quotes[rows]) - quotes[rows]) % 2 == 1
                numbers = started + np.cumsum(~inside & ~blank[rows]) - 1
                side, started = int(side + quotes[rows].sum()) % 2, int(numbers[-1]) + 1
                # Blank lines between records belong to none.
                used = inside | ~blank[rows]
                numbers, lines = numbers[used], batch.column("text")[rows].filter(pa.array(used))
                firsts = np.flatnonzero(np.diff(numbers, prepend=-1))
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*firsts, len(lines)], pa.int32()), lines), "\n")
                numbers = numbers[firsts]
                if len(numbers) and numbers[0] == last:
                    kept.append(texts[0].as_py())
                    numbers, texts = numbers[1:], texts[1:]
                if len(numbers):
                    if kept:
                        yield ended(key, last, kept)
                    yield made(key, numbers[:-1], texts[:-1])
                    last, kept = int(numbers[-1]), [texts[-1].as_py()]
        if kept:
            yield ended(key, last, kept, side == 1)

    return run


def read_csv_records(spark: SparkSession, path: str, spec: EntitySpec = EXOPLANETS) -> DataFrame:
    """The data records of the CSV files under ``path``, each file read by as many tasks as it has blocks.

    Returns ``file_name``, ``record_no`` (from 1 in each file) and the columns as text. A line break
    inside quotes belongs to its field, wherever the file is split: a first pass counts the quotes of
    every block, which tells whether the next one begins inside a quoted field. So quotes must be
    doubled inside quoted fields and stand nowhere else; read a file with stray quotes whole, by
    ``parse_csv_files``. The records are stored once under the shared checkpoint folder.
    """
    text = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).cast("long").alias("quotes"),
        (strip_ws(text) == "").alias("blank"), text.alias("text"),
    )
    entries, file, side, started = {}, None, 0, 0
    # One row for each block, some hundred bytes for a hundred megabytes.
    for r in sorted(lines.drop("text").mapInArrow(_summaries, _SUMMARY).collect()):
        if r["file"] != file:
            file, side, started = r["file"], 0, 0
        entries[r["file"], r["block"]] = side, started
        started += r["inside"] if side else r["outside"]
        side = (side + r["turns"]) % 2
    stored = f"{new_warehouse_root(spark, 'csv_records')}/pieces"
    lines.mapInArrow(_pieces(entries), _PIECES).write.parquet(stored)
    pieces = spark.read.schema(_PIECES).parquet(stored)
    # Only a record that the end of a block breaks has parts to be brought together.
    parts = pieces.where("part IS NOT NULL").groupBy("file", "record_no").agg(F.sort_array(F.collect_list(F.struct("part", "text"))).alias("parts"))
    broken = parts.select("file", "record_no", F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"))
    records = pieces.where("part IS NULL").select("file", "record_no", "text").unionByName(broken)
    records = records.withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    headers = records.where("record_no = 0").select("file", header_columns(F.col("text")).alias("header"))
    rows = records.where("record_no > 0").join(F.broadcast(headers), "file")
    return with_named_fields(rows.withColumnRenamed("file", "file_name"), "text", "header", spec)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files under ``path`` as (file_name, landed_at, content), one row each."""
    return spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("content"),
    )


def files_as_feed(files: DataFrame, spec: EntitySpec = EXOPLANETS) -> tuple[DataFrame, DataFrame]:
    """Treat each landed file as one extract: (feed rows, extract list).

    ``files`` has ``file_id``, ``landed_at`` and ``content``. Row ids are
    derived from the file id and line number, so they are stable on re-read;
    as decimals they have room for every file id.
    """
    rows = parse_csv_files(files, spec)
    feed = rows.select(
        (F.col("file_id").cast("decimal(20,0)") * F.lit(1 << 32) + F.col("line_no")).alias("row_id"),
        F.col("file_id").alias("extract_id"),
        "line_no",
        *spec.business,
    )
    extracts = files.select(F.col("file_id").alias("extract_id"), "landed_at")
    return feed, extracts
