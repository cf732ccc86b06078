"""Cache and materialise intermediate results for multi-pass computations."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.operators.frames import union_all
from mirrorlog.operators.skew import estimate_size_bytes
from mirrorlog.session import TARGET_FILE_BYTES, new_workspace_path

# Unions of more DataFrames than this are compacted into one table to keep query plans small across iterations.
_MAX_PARTS = 12
# Below this size, a partition of a cached result does not justify its own task and output file.
_MIN_PARTITION_BYTES = 2 * 1024 * 1024


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context, leaving no files behind. Partitions lost with an executor are recomputed.

    Spark does not coalesce small shuffle partitions of a cached result, so this does it based on the actual size.
    """
    rows.persist()
    try:
        rows.count()
        size_bytes = estimate_size_bytes(rows.select("*"))
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_files = size_bytes // TARGET_FILE_BYTES.get(rows.sparkSession)
        yield rows.coalesce(
            max(num_files + 1, min(parallelism, size_bytes // _MIN_PARTITION_BYTES))
        )
    finally:
        rows.unpersist()


class ScratchStore:
    """Truncates lineage by writing Parquet to shared storage, so losing an executor costs at most one iteration.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics and supports column pruning.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = new_workspace_path(spark, "scratch")
        self._numbers = itertools.count()

    def save(self, rows: DataFrame) -> DataFrame:
        path = f"{self._root}/{next(self._numbers)}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def extended(self, parts: list[DataFrame], new_part: DataFrame) -> list[DataFrame]:
        """Return `parts` plus `new_part`, compacted into one materialised DataFrame if the list exceeds `_MAX_PARTS`."""
        parts = [*parts, new_part]
        return [self.save(union_all(parts))] if len(parts) > _MAX_PARTS else parts
