"""Spark session setup, shared storage paths, and intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indexmill.filesystem import HadoopPath

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    name: str = "indexmill", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs; ``config`` overrides them."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The tables compress well, so even a small Parquet split justifies its own task.
        "spark.sql.files.openCostInBytes": "512k",
        # Listing twenty years of monthly partitions is faster on the driver than in a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        # One refresh overflows the default 100-entry codegen cache, evicting classes the next could reuse.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        # Capturing the Python call site of every Column operation slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map={**defaults, **(config or {})})
        .getOrCreate()
    )


def build_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown enabled, so count, min and max come from Parquet footers.

    In this session, min and max fail if any file lacks statistics for the column.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="indexmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_run_timestamp() -> str:
    """Return the current UTC time as a sortable, filename-safe string."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d_%H%M%S_%f")


class OutputFolders(NamedTuple):
    """Output directories for a job. Each is created on first write."""

    root: str
    landing: str
    reports: str
    warehouse: str
    exports: str
    streams: str

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str | None) -> OutputFolders:
        """Build the paths under ``output_dir``, defaulting to a new subdirectory of the checkpoint directory."""
        root = (
            output_dir
            or f"{get_checkpoint_dir(spark)}/run-{make_run_timestamp()}-{uuid.uuid4().hex[:8]}"
        )
        return cls(root, *[f"{root}/{name}" for name in cls._fields[1:]])


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage. Best for narrow DataFrames that don't need column pruning."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as a temporary Parquet table for the lifetime of the application.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    spark = frame.sparkSession
    path = f"{_make_scratch_dir(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@cache
def _make_scratch_dir(spark: SparkSession) -> str:
    return HadoopPath(spark, get_checkpoint_dir(spark)).make_scratch_folder()


def force_evaluation(frame: DataFrame) -> None:
    """Evaluate ``frame`` for its side effects and discard the output."""
    frame.write.save(format="noop", mode="append")


def write_and_count(
    frame: DataFrame,
    conditions: Mapping[Any, Column | str],
    write: Callable[[DataFrame], Any] = stage,
) -> tuple[Any, dict[Any, int]]:
    """Return the result of ``write(frame)`` and the number of written rows matching each condition.

    The counts are observed metrics, so they need no extra scan. They are collected in the write's
    final stage, where Spark does not double-count retried tasks.
    """
    observation = Observation()
    count_exprs = [
        count_if(expr(condition) if isinstance(condition, str) else condition).alias(
            f"count_{i}"
        )
        for i, condition in enumerate(conditions.values())
    ]
    write_result = write(frame.observe(observation, *count_exprs))
    return write_result, dict(zip(conditions, observation.get.values()))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as run totals, via Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
