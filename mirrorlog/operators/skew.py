"""Hot key detection and skew-aware joins.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. That excludes
a side that was just aggregated to one row per key or passed through a window, so those cases are handled
explicitly. Hot key detection affects only how work is partitioned, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, pmod, sequence, when

from mirrorlog.functions.columns import quote_all
from mirrorlog.functions.envelope import LOG_ORDER
from mirrorlog.session import HOT_KEY_ROWS, TASK_ROWS

# Expected number of sampled rows for a key at the hot key threshold. Determines the sampling fraction.
_SAMPLES_AT_THRESHOLD = 25
# Approximate lower bound on the size of a distinct change, even when well compressed.
_MIN_BYTES_PER_ROW = 10
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def _get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the cluster's default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes key columns of any type. A collision only causes a key to be split unnecessarily."""
    return f"xxhash64({', '.join(quote_all(keys))})"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split across all cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= num_cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_cores)


@dataclass(frozen=True)
class HotKeys:
    """The number of splits for each hot key, indexed by key hash, and the estimated total row count of those keys.

    A key is hot if its row count exceeds both `HOT_KEY_ROWS` and half the average rows per task. This gives at
    most two hot keys and six splits per task slot, regardless of input size. `input_rows` is the estimated row
    count across all keys, or 0 if the input is too small to be sampled.
    """

    pieces_by_hash: dict[int, int] = field(default_factory=dict)
    total_rows: int = 0
    input_rows: int = 0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling `df`, which should be cheap to read, such as a direct scan of a change feed."""
        min_rows = HOT_KEY_ROWS.get(df.sparkSession)
        if estimate_size_bytes(df) < min_rows * _MIN_BYTES_PER_ROW:
            return cls()
        max_keys = 2 * _get_parallelism(df.sparkSession)
        fraction = min(1.0, _SAMPLES_AT_THRESHOLD / min_rows)
        sample = df.sample(fraction, seed=0).selectExpr(f"{key_hash_sql(keys)} AS key")
        key_counts = dict(
            sample.rollup("key").count().orderBy(desc("count")).take(max_keys + 1)
        )
        # A hash is never null, so the null key is the rollup's grand total.
        sample_size = key_counts.pop(None, 0)
        threshold = max(min_rows * fraction, sample_size / max_keys)
        hot_counts = {
            key: count for key, count in key_counts.items() if count > threshold
        }
        split_counts = {
            key: math.ceil(2 * count / threshold) for key, count in hot_counts.items()
        }
        return cls(
            split_counts,
            math.ceil(sum(hot_counts.values()) / fraction),
            math.ceil(sample_size / fraction),
        )

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def matches(self, keys: Sequence[str]) -> Column:
        return expr(
            f"{key_hash_sql(keys)} IN ({', '.join(f'{key}L' for key in self.pieces_by_hash)})"
        )

    def pieces(self, keys: Sequence[str]) -> Column:
        """Return the number of splits for each row's key, which is 1 unless the key is hot."""
        entries = ", ".join(
            f"{key}L, {num_splits}" for key, num_splits in self.pieces_by_hash.items()
        )
        return when(
            self.matches(keys), expr(f"map({entries})[{key_hash_sql(keys)}]")
        ).otherwise(1)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, using the estimated `row_count` to target at most `TASK_ROWS` rows per partition.

    AQE sizes partitions by compressed bytes, but a change is roughly 40 times larger in a stage's hash tables and
    sort buffers. The partition count is therefore left to AQE only when one task per core is enough.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(row_count / TASK_ROWS.get(df.sparkSession))
    return (
        df.repartition(num_tasks, *quote_all(keys))
        if num_tasks > num_cores
        else df.repartition(*quote_all(keys))
    )


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Repartition by `keys` so that downstream aggregations and joins whose keys include them share one shuffle.

    If any key is hot, return the input unchanged so that each step can pre-aggregate before its own shuffle.
    """
    hot_keys = HotKeys.find(df, keys) if hot_keys is None else hot_keys
    return df if hot_keys else repartition_by_row_count(df, keys, hot_keys.input_rows)


def deduplicate_if_skewed(changes: DataFrame) -> DataFrame:
    """Deduplicate if any change is heavily duplicated; otherwise defer to a later step to avoid a shuffle.

    Identical rows compress so well that AQE, which measures bytes, may not detect them as skew in a join.
    """
    return changes.distinct() if HotKeys.find(changes, LOG_ORDER) else changes


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one join of `left` to `right`, salting hot keys to spread them across tasks.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat unmatched rows of the replicated side"
        )
    if not hot_keys:
        return left.join(right, list(keys), how)
    num_salts = hot_keys.pieces(keys)
    salted = left.withColumn(
        "__salt", pmod(F.hash(*quote_all(left.columns)), num_salts)
    )
    replicated = right.withColumn("__salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "__salt"], how).drop("__salt")


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_expr: Column,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add `agg_expr`, computed per key, to every row as `output_col`. Keys must not be null.

    Uses a single-pass window, or an aggregation followed by a salted join if there are hot keys.
    """
    if not hot_keys:
        return df.withColumn(
            output_col, agg_expr.over(Window.partitionBy(*quote_all(keys)))
        )
    return salted_join(
        df, df.groupBy(*quote_all(keys)).agg(agg_expr.alias(output_col)), keys, hot_keys
    )
