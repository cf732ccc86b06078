"""Temporal joins on log position between tables from the same connection.

Joining on the key and then filtering on position would produce a cross product of each key's versions. These joins
instead union both sides into one timeline, so their cost scales with the input and output sizes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from mirrorlog.functions.columns import quote_all
from mirrorlog.functions.envelope import (
    LOG_ORDER,
    LSN,
    OPERATION,
    SEQVAL,
    is_live,
    payload_columns,
)
from mirrorlog.operators.frames import filter_not_null
from mirrorlog.operators.latest import deduplicate_changes
from mirrorlog.operators.skew import key_hash_sql
from mirrorlog.operators.timeline import Timeline, first_after, last_before, sum_before
from mirrorlog.session import HOT_KEY_ROWS

# Sentinel that sorts after every hexadecimal LSN.
_OPEN_END_LSN = "z"
# Event order within one LSN: a new parent version is visible to intervals that start there, not those that end there.
_CHILD_ENDS, _PARENT_CHANGES, _CHILD_STARTS = range(3)


def as_of_join(
    probes: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    output_col: str,
    probes_like: DataFrame | None = None,
) -> DataFrame:
    """Add the struct `output_col` to each probe row, holding its key's row as of the end of the probe's transaction.

    The struct is null if no such row existed or a join key is null. `probes_like` is a cheaper DataFrame with a
    similar distribution of keys and log positions, used for hot key detection.
    """
    value_cols = [column for column in payload_columns(changes) if column not in keys]
    entry = struct(when(is_live(), struct(*quote_all(value_cols))).alias("row"))

    def union_events(probe_df: DataFrame, change_df: DataFrame) -> DataFrame:
        entries = filter_not_null(change_df, keys).select(
            *quote_all(keys),
            *LOG_ORDER,
            entry.alias("__entry"),
            lit(False).alias("__probe"),
        )
        return probe_df.withColumn("__probe", lit(True)).unionByName(
            entries, allowMissingColumns=True
        )

    sample_source = union_events(
        probes if probes_like is None else probes_like, changes
    )
    events = union_events(probes, deduplicate_changes(changes, *keys, *value_cols))
    return (
        Timeline(keys, sample_source, order=[LSN, "__probe", SEQVAL, OPERATION])
        .annotate(events, __found=last_before(col("__entry")))
        .filter("__probe")
        .select(*quote_all(probes.columns), col("__found.row").alias(output_col))
    )


def overlap_join(
    children: DataFrame,
    child_keys: Sequence[str],
    parents: DataFrame,
    parent_keys: Sequence[str],
) -> DataFrame:
    """Return one row per interval [`from_lsn`, `to_lsn`) in which a child and its parent were both unchanged.

    Both inputs are change feeds. The child's foreign key columns must have the same names as `parent_keys`; no other
    payload column may appear on both sides. A version is a key's state at the end of a transaction.

    Parent versions are numbered sequentially. Each child version looks up the version numbers in effect at its start
    and end, then fetches exactly that range with an equi-join.
    """
    parent_versions = _versions(parents, parent_keys)
    child_versions = _versions(children, child_keys).filter(is_live()).drop("__number")
    events = _build_interval_events(
        child_versions, child_keys, parent_versions, parent_keys
    )
    sample_source = _build_interval_events(
        children.withColumn("__to", lit(_OPEN_END_LSN)),
        child_keys,
        parents,
        parent_keys,
    )
    timeline = Timeline(parent_keys, sample_source, order=["__at", "__kind", "__tie"])

    version_ranges = (
        timeline.annotate(
            events, __seen=sum_before((col("__kind") == _PARENT_CHANGES).cast("long"))
        )
        .filter("__child IS NOT NULL")
        .groupBy(*quote_all(parent_keys), "__child")
        .agg(F.min("__seen").alias("__first"), F.max("__seen").alias("__last"))
    )
    if timeline.is_sliced:
        version_ranges = _split_long_spans(version_ranges)
    return (
        version_ranges.withColumn("__number", explode(sequence("__first", "__last")))
        .join(parent_versions.filter(is_live()), [*parent_keys, "__number"])
        .select(
            "__child.values.*",
            *quote_all(payload_columns(parents)),
            greatest(f"__child.{LSN}", LSN).alias("from_lsn"),
            least("__child.__to", "__to").alias("to_lsn"),
        )
    )


def _build_interval_events(
    children: DataFrame,
    child_keys: Sequence[str],
    parents: DataFrame,
    parent_keys: Sequence[str],
) -> DataFrame:
    """Build one event per parent version, plus a start and an end event carrying each child version."""
    join_keys = quote_all(parent_keys)
    child_payload = struct(
        *quote_all(
            name for name in payload_columns(children) if name not in parent_keys
        )
    )
    child_events = filter_not_null(children, parent_keys).select(
        *join_keys,
        expr(
            f"stack(2, {LSN}, {_CHILD_STARTS}, coalesce(__to, '{_OPEN_END_LSN}'), {_CHILD_ENDS}) AS (__at, __kind)"
        ),
        # The tie-breaker allows a slice boundary between children when many start or end at the same LSN.
        expr(key_hash_sql(child_keys)).alias("__tie"),
        struct(child_payload.alias("values"), LSN, "__to").alias("__child"),
    )
    parent_events = parents.selectExpr(
        *join_keys, f"{LSN} AS __at", f"{_PARENT_CHANGES} AS __kind", "0L AS __tie"
    )
    return child_events.unionByName(parent_events, allowMissingColumns=True)


def _versions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key and transaction, with a 1-based `__number` and the next version's LSN `__to`."""
    timeline = Timeline(keys, like=changes, order=[LSN])
    versions = timeline.annotate(
        timeline.collapse(changes),
        __earlier=sum_before(lit(1)),
        __to=first_after(col(LSN)),
    )
    return versions.selectExpr(
        *quote_all(changes.columns), "__earlier + 1 AS __number", "__to"
    )


def _split_long_spans(version_ranges: DataFrame) -> DataFrame:
    """Split ranges that cover many parent versions into chunks and distribute them across tasks."""
    chunk_size = HOT_KEY_ROWS.get(version_ranges.sparkSession)
    return (
        version_ranges.withColumn(
            "__first", expr(f"explode(sequence(__first, __last, {chunk_size}L))")
        )
        .withColumn("__last", expr(f"least(__last, __first + {chunk_size - 1})"))
        .repartition("__child", "__first")
    )
