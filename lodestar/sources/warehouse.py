"""The load's own storage: staging by run, dimension snapshots and the run log.

Parquet has no MERGE, UPDATE or identity columns, so the three tables are
laid out to make each write safe to repeat:

* staging is partitioned by ``source_run_id`` and written with dynamic
  partition overwrite, so re-running a run replaces only its own rows;
* the dimension lies in hash buckets of its key. A version is a list of bucket
  files, published by appending one row to a small version table after all files
  were written. Readers never see a half-written dimension, a failed run changes
  nothing, and a version shares the buckets it does not touch with the one before;
* the run log is an append-only list of events, folded to the last event of
  each run id, which gives the RUNNING -> SUCCESS / FAILED transitions. The row that
  publishes a version also carries the last events of the runs merged in it, so
  that the two cannot disagree wherever a load stops.

Seed frames (an existing dimension, staging history or run log) are read in
place and never copied.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from lodestar.operators.clean import keep_last
from lodestar.operators.reports import current_view
from lodestar.spec import EXOPLANETS, RUN_LOG_SCHEMA, EntitySpec

# ``closed``: nothing is left to do for the run, as it succeeded or its data was refused. A run
# that an error ended is not closed and can be run again.
_EVENT_FIELDS = [
    StructField("event_no", LongType(), False), StructField("extract_id", LongType(), True), StructField("closed", BooleanType(), True),
]
LOG_EVENT_SCHEMA = StructType(RUN_LOG_SCHEMA.fields + _EVENT_FIELDS)
_FILES = StructType().add("bucket", "integer").add("path", "string").add("table_rows", "long").add("max_id", "long").add("latest", "date")
_VERSIONS_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("published_ns", LongType(), False),
        StructField("buckets", IntegerType(), False),
        StructField("files", ArrayType(_FILES), False),
        StructField("closed_runs", ArrayType(LOG_EVENT_SCHEMA), False),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    When the session names none, a folder under the SQL warehouse directory
    (also shared by the cluster) becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lodestar_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def new_warehouse_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables under the shared checkpoint folder."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The schema's columns in its order and types; writing a null to a required one fails."""
    columns = []
    for f in schema.fields:
        value = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            refused = F.raise_error(F.lit(f"required column {f.name} is null")).cast(f.dataType)
            value = F.coalesce(value, refused)
        columns.append(value.alias(f.name))
    return df.select(*columns)


class Warehouse:
    """Staging, dimension and run log of one entity under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: EntitySpec = EXOPLANETS,
        seed_dimension: DataFrame | None = None,
        seed_staging: DataFrame | None = None,
        seed_log: DataFrame | None = None,
        buckets: int = 16,
    ):
        """``buckets`` counts for a dimension's first version; one should hold about a gigabyte at most."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.seed_dimension = seed_dimension
        self.seed_staging = seed_staging
        self.seed_log = seed_log
        self.buckets = buckets
        self.staging_path = f"{self.root}/staging"
        self.log_path = f"{self.root}/run_log"
        self.versions_path = f"{self.root}/dimension_versions"
        self.outputs_path = f"{self.root}/outputs"

    def bootstrap(self) -> None:
        """Create the tables that do not exist yet, empty, and make the reporting view anew."""
        if self.seed_staging is None and not path_exists(self.spark, self.staging_path):
            self.write_staging(self._empty(self.spec.staging_schema()))
        if self.seed_dimension is None and self._current() is None:
            self.publish_dimension(self._empty(self.spec.dimension_schema()), 0)
        if self.seed_log is None and not path_exists(self.spark, self.log_path):
            self._empty(LOG_EVENT_SCHEMA).write.parquet(self.log_path)
        current_view(self.dimension(), self.spec)

    # dimension ---------------------------------------------------------
    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _current(self):
        if not path_exists(self.spark, self.versions_path):
            return None
        versions = self.spark.read.schema(_VERSIONS_SCHEMA).parquet(self.versions_path).drop("closed_runs")
        # The latest publication counts: a restarted run may publish after a newer one.
        return versions.orderBy(F.desc("published_ns")).first()

    def dimension(self, buckets: list[int] | None = None) -> DataFrame:
        """The latest published dimension, else the seed, else an empty one.

        With ``buckets``, only these of a published dimension.
        """
        schema = self.spec.dimension_schema()
        current = self._current()
        if current is not None:
            paths = [f["path"] for f in current["files"] if buckets is None or f["bucket"] in buckets]
            return self.spark.read.schema(schema).parquet(*paths) if paths else self._empty(schema)
        if self.seed_dimension is not None:
            return self.seed_dimension.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self._empty(schema)

    def dimension_limits(self) -> tuple[int, dt.date | None]:
        """The dimension's greatest id (0 if empty) and its high watermark; a published one knows them."""
        current = self._current()
        if current is None:
            last, latest = self.dimension().agg(F.max("id"), F.max(self.spec.watermark)).first()
            return last or 0, latest
        files = current["files"]
        return max((f["max_id"] for f in files), default=0), max((f["latest"] for f in files if f["latest"]), default=None)

    def current_buckets(self) -> int:
        """The number of buckets that the next version has."""
        current = self._current()
        return self.buckets if current is None else current["buckets"]

    def bucket_of(self, buckets: int) -> Column:
        """The bucket of a row's key, by the hash that joins on the key partition by."""
        return F.pmod(F.hash(self.spec.key), F.lit(buckets))

    def touched_buckets(self, rows: DataFrame) -> list[int] | None:
        """The buckets of a published dimension that the keys of ``rows`` belong to; None if there is none yet."""
        if self._current() is None:
            return None
        return [r[0] for r in rows.select(self.bucket_of(self.current_buckets())).distinct().collect()]

    def new_dimension_path(self, version: int) -> str:
        return f"{self.root}/dimension/v={version}-{uuid.uuid4().hex[:12]}"

    def write_buckets(self, df: DataFrame, path: str, buckets: int) -> list[tuple]:
        """Write rows by bucket and return the files' entries for ``publish``."""
        rows = conform(df, self.spec.dimension_schema())
        rows.withColumn("bucket", self.bucket_of(buckets)).write.partitionBy("bucket").parquet(path)
        return self.bucket_files(path)

    def bucket_files(self, path: str) -> list[tuple]:
        """Entries of the buckets written under ``path``, one for each."""
        schema = StructType(self.spec.dimension_schema().fields + [StructField("bucket", IntegerType())])
        written = self.spark.read.schema(schema).parquet(path)
        found = written.groupBy("bucket").agg(F.count("*"), F.max("id"), F.max(self.spec.watermark)).collect()
        return [(bucket, f"{path}/bucket={bucket}", *figures) for bucket, *figures in found]

    def publish(self, version: int, files: list[tuple], buckets: int, closed_runs: list[dict] = ()) -> None:
        """Make a list of bucket files the current dimension and close the runs merged in it, by one small append."""
        events = [tuple(r.values()) for r in self._events(closed_runs)]
        marker = self.spark.createDataFrame([(int(version), time.time_ns(), buckets, files, events)], _VERSIONS_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(self.versions_path)

    def publish_dimension(self, df: DataFrame, version: int) -> None:
        """Write all buckets of a new dimension version, then make it current."""
        self.publish(version, self.write_buckets(df, self.new_dimension_path(version), self.buckets), self.buckets)

    def publish_changes(self, version: int, files: list[tuple], touched: list[int] | None, closed_runs: list[dict] = ()) -> None:
        """Replace the ``touched`` buckets (None: all) by ``files``; the version keeps all others as they are."""
        current = self._current()
        kept = [] if touched is None else [tuple(f) for f in current["files"] if f["bucket"] not in touched]
        self.publish(version, kept + files, self.buckets if touched is None else current["buckets"], closed_runs)

    # staging -----------------------------------------------------------
    def staging(self) -> DataFrame:
        """Seed staging history plus every partition this warehouse wrote."""
        schema = self.spec.staging_schema()
        parts = []
        if self.seed_staging is not None:
            parts.append(self.seed_staging.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        if path_exists(self.spark, self.staging_path):
            parts.append(self.spark.read.schema(schema).parquet(self.staging_path))
        if not parts:
            return self._empty(schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def staged_run(self, run_id: int) -> DataFrame:
        """Rows one run staged; prunes to that run's partition."""
        return self.staging().where(F.col("source_run_id") == F.lit(run_id))

    def write_staging(self, rows: DataFrame) -> int:
        """Write runs' rows, replacing exactly the partitions of the runs present; returns their number.

        Rows come ordered by run and key in ranges, so a large run is written by
        many tasks and each task opens few partitions.
        """
        seen = Observation()
        (
            conform(rows, self.spec.staging_schema())
            .observe(seen, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_run_id")
            .parquet(self.staging_path)
        )
        return seen.get["rows"]

    def max_staging_id(self) -> int:
        m = self.staging().agg(F.max("id")).first()[0]
        return int(m) if m is not None else 0

    # run log -----------------------------------------------------------
    def _events(self, rows: list[dict]) -> list[dict]:
        base = time.time_ns()
        made = [{f.name: r.get(f.name) for f in LOG_EVENT_SCHEMA.fields} | {"event_no": base + i} for i, r in enumerate(rows)]
        for r in made:
            if r["error_message"] is not None:
                r["error_message"] = str(r["error_message"])[:4000]
        return made

    def log_events(self, rows: list[dict]) -> None:
        """Append run-log events (one dict per run transition)."""
        if rows:
            self.spark.createDataFrame(self._events(rows), LOG_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def events(self) -> DataFrame:
        """All events this warehouse logged, those published with a dimension included."""
        made = self._empty(LOG_EVENT_SCHEMA)
        if path_exists(self.spark, self.log_path):
            made = self.spark.read.schema(LOG_EVENT_SCHEMA).parquet(self.log_path)
        if path_exists(self.spark, self.versions_path):
            versions = self.spark.read.schema(_VERSIONS_SCHEMA).parquet(self.versions_path)
            made = made.unionByName(versions.select(F.explode("closed_runs").alias("run")).select("run.*"))
        return made

    def run_log(self) -> DataFrame:
        """One row per run: the seed log's rows, overridden by the latest events."""
        events = self.events()
        if self.seed_log is not None:
            seed = self.seed_log.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields], F.lit(-1).cast("long").alias("event_no"))
            events = seed.unionByName(events, allowMissingColumns=True)
        return keep_last(events, ["id"], ["closed", "event_no"]).select(*[f.name for f in RUN_LOG_SCHEMA.fields])

    def closed_run(self, run_id: int) -> dict | None:
        """The last event of a run for which nothing is left to do."""
        closed = self.events().where((F.col("id") == F.lit(run_id)) & F.col("closed")).first()
        return None if closed is None else closed.asDict()

    def next_run_id(self) -> int:
        m = self.run_log().agg(F.max("id")).first()[0]
        return int(m) + 1 if m is not None else 1

    # recorded outputs ----------------------------------------------------
    def record(self, name: str, df: DataFrame) -> DataFrame:
        """Write a job's result table and return it read back."""
        path = f"{self.outputs_path}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def midnight(d: dt.date | None) -> dt.datetime | None:
    return None if d is None else dt.datetime(d.year, d.month, d.day)
