"""Keeping the dimension current from a stream of landed extracts.

An extract may arrive in several files and over several micro-batches. Arriving rows are
stored by extract and file, and an extract becomes one run, with the catch-up rules, once
it is complete: extracts land in order, so the arrival of a later one closes it, and
``finish_load`` closes the last.

A restarted stream goes on from two records. The run log tells which extracts are closed:
their run succeeded, or their data was refused. An extract whose run was stopped, or ended
in an error such as a full disk, is run again under its old run id, replacing what it
staged. The list of arrived files tells a file that is delivered again from rows that come
too late, after a later extract has closed theirs; these raise ``LateRows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodestar.plans.replay import replay
from lodestar.sources.warehouse import Warehouse, path_exists

#: The column that names the file each row arrived in.
FILE = "arrived_in"
ARRIVED = "file string, extract_id long, lines long"


class LateRows(RuntimeError):
    """Rows arrived for extracts that are closed; ``extracts`` has their ids."""

    def __init__(self, extracts: list[int]):
        super().__init__(f"rows arrived too late for extracts {extracts}: they or later ones have been loaded")
        self.extracts = extracts


class Arrivals:
    """Rows that arrived for a warehouse, by extract and file, and the list of these files."""

    def __init__(self, warehouse: Warehouse, extracts: DataFrame):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.rows_path, self.files_path = f"{warehouse.root}/arrivals/rows", f"{warehouse.root}/arrivals/files"
        self.landed = extracts.select("extract_id", F.struct("landed_at", "extract_id").alias("landed"))

    def files(self) -> DataFrame:
        if not path_exists(self.spark, self.files_path):
            return self.spark.createDataFrame([], ARRIVED)
        return self.spark.read.schema(ARRIVED).parquet(self.files_path)

    def closed(self) -> DataFrame:
        """The extracts for which nothing is left to do."""
        return self.warehouse.events().where("closed AND extract_id IS NOT NULL").select("extract_id").distinct()

    def add(self, batch: DataFrame) -> None:
        """Store a micro-batch; a file that is delivered again replaces its own rows."""
        new = batch.groupBy(F.col(FILE).alias("file"), "extract_id").agg(F.count("*").alias("lines")).join(
            self.files().select("file", "extract_id"), ["file", "extract_id"], "left_anti"
        )
        # One row for each new file and extract of the micro-batch.
        arrived = new.join(self.landed, "extract_id").collect()
        last = self.closed().join(self.landed, "extract_id").agg(F.max("landed").alias("last")).first()["last"]
        late = sorted({r["extract_id"] for r in arrived if last is not None and r["landed"] <= last})
        if late:
            raise LateRows(late)
        (
            batch.withColumn("file_hash", F.hex(F.xxhash64(FILE))).drop(FILE).hint("rebalance", "extract_id")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_id", "file_hash")
            .parquet(self.rows_path)
        )
        # Listed once stored: a stop in between leaves the file to be delivered again.
        if arrived:
            listed = self.spark.createDataFrame([(r["file"], r["extract_id"], r["lines"]) for r in arrived], ARRIVED)
            listed.coalesce(1).write.mode("append").parquet(self.files_path)

    def open_extracts(self) -> list:
        """Arrived extracts that are not closed, in landing order, with the run id that each has had."""
        runs = self.warehouse.events().groupBy("extract_id").agg(F.max("id").alias("run_id"))
        waiting = self.files().select("extract_id").distinct().join(self.closed(), "extract_id", "left_anti")
        return waiting.join(self.landed, "extract_id").join(runs, "extract_id", "left").orderBy("landed").collect()

    def rows(self, extracts: list[int]) -> DataFrame:
        """The stored rows of some extracts; the files of all others stay unread."""
        paths = [f"{self.rows_path}/extract_id={x}" for x in extracts]
        rows = self.spark.read.option("basePath", self.rows_path).parquet(*paths)
        return rows.withColumn("extract_id", F.col("extract_id").cast("long")).drop("file_hash")


def load_batch(warehouse: Warehouse, batch: DataFrame, extracts: DataFrame) -> None:
    """Store a micro-batch's rows, whose column ``arrived_in`` names their file, then run every complete extract."""
    arrivals = Arrivals(warehouse, extracts)
    arrivals.add(batch)
    _run_open(arrivals, extracts, arrivals.open_extracts()[:-1])


def finish_load(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Run the last arrived extract too: nothing more will land for it."""
    arrivals = Arrivals(warehouse, extracts)
    _run_open(arrivals, extracts, arrivals.open_extracts())


def _run_open(arrivals: Arrivals, extracts: DataFrame, ready: list) -> None:
    if not ready:
        return
    next_id = arrivals.warehouse.next_run_id()
    run_ids = []
    for r in ready:
        run_ids.append(next_id if r["run_id"] is None else r["run_id"])
        next_id += r["run_id"] is None
    ids = [r["extract_id"] for r in ready]
    replay(arrivals.warehouse, arrivals.rows(ids), extracts.where(F.col("extract_id").isin(ids)), run_ids=run_ids)


def start_recurring_load(
    warehouse: Warehouse,
    source_path: str,
    schema: StructType,
    extracts: DataFrame,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed extract files from ``source_path`` into the warehouse.

    The newest extract waits for a later one, or for ``finish_load``.
    """
    spark: SparkSession = warehouse.spark
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_path).select("*", F.col("_metadata.file_path").alias(FILE))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(warehouse, batch, extracts)

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()
