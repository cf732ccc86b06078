"""Spark session helpers, library settings, and the shared working directory for jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirrorlog.errors import ConfigurationError

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class Setting:
    """An integer that can be tuned like any Spark setting, with `--conf` or `spark.conf.set`."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Row count above which a key is treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.mirrorlog.hotKeyRows", 100_000)
# Approximate maximum number of rows that one task deduplicates, groups and joins in a single pass.
TASK_ROWS = Setting("spark.mirrorlog.taskRows", 400_000)
# Tables up to this size are fully rewritten, which is cheaper than scanning for affected files.
SMALL_TABLE_BYTES = Setting("spark.mirrorlog.smallTableBytes", 128 * 1024 * 1024)
# Target file size for compaction.
TARGET_FILE_BYTES = Setting("spark.mirrorlog.targetFileBytes", 256 * 1024 * 1024)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session for unattended runs; `settings` override the defaults. Any Spark Classic session also works."""
    builder = SparkSession.builder.appName("mirrorlog").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording a Python call site for each column expression dominates the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Lets a restarted stream reuse generated code instead of compiling it under a new class loader.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Every sort and hash table in a task starts by zeroing one memory page, up to 64 MB by default.
            "spark.buffer.pageSize": "2m",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`, or a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mirrorlog-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small config or report DataFrame via Arrow, so it has a known size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the planner eliminate any joins and unions with it."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
