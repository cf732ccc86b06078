"""Incrementally maintained tables derived from replicated tables.

Each commits its checkpoint atomically with its data, so a repeated or interrupted run never double-counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from mirrorlog.errors import ConfigurationError, SchemaMismatchError
from mirrorlog.functions.columns import quote, quote_all
from mirrorlog.functions.envelope import LSN, OPERATION, SEQVAL
from mirrorlog.functions.positions import LogRange
from mirrorlog.operators.drift import MISSING_COLUMNS_COL
from mirrorlog.operators.frames import match_keys, build_range_filter
from mirrorlog.operators.history import IS_LATEST, extend_versions
from mirrorlog.operators.merge import add_totals
from mirrorlog.operators.normalise import normalise
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.operators.skew import HotKeys, salted_join
from mirrorlog.plans.table_sync import TableSync
from mirrorlog.session import map_concurrently
from mirrorlog.sinks.table import Table
from mirrorlog.sources.base import ChangeSource

_APPLIED_LSN_KEY = "applied_lsn"
_APPLIED_VERSION_KEY = "applied_version"


class VersionHistory:
    """SCD Type 2 history of a source table: every version of every row, with its validity interval.

    Only a key's latest version can still change. Those rows have their own partition, so a run never reads or
    rewrites the rest of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: ChangeSource,
        source_table: str,
        keys: Sequence[str],
    ) -> None:
        self.table = Table(spark, path, partition_by=[IS_LATEST])
        self._source = source
        self._source_table = source_table
        self._keys = keys

    def run(self, end_lsn: str | None = None) -> None:
        """Add the versions up to `end_lsn`, which defaults to the end of the log."""
        end_lsn = end_lsn or self._source.log_end()
        applied_lsn = self.table.mark(_APPLIED_LSN_KEY)
        if applied_lsn is not None and applied_lsn >= end_lsn:
            return
        log_range = LogRange(applied_lsn, end_lsn)
        changes = normalise(self._source.changes(self._source_table, log_range))
        if MISSING_COLUMNS_COL in changes.columns:
            raise SchemaMismatchError(
                f"the changes of {self._source_table} do not all have the same columns"
            )
        commits = self._source.commits(log_range)
        metadata = {_APPLIED_LSN_KEY: end_lsn}

        def apply_changes(latest_versions: DataFrame | None) -> DataFrame:
            return extend_versions(latest_versions, changes, commits, self._keys)

        if applied_lsn is None:
            self.table.replace(apply_changes(None), metadata)
        else:
            self.table.merge(
                changes,
                self._keys,
                apply_changes,
                partition=f"{IS_LATEST}=true",
                marks=metadata,
            )

    def read(self) -> DataFrame:
        history = self.table.read()
        version_cols = ["version_no", LSN, "to_lsn", "valid_from", "valid_to"]
        payload_cols = [
            name
            for name in history.columns
            if name not in (*version_cols, SEQVAL, OPERATION, IS_LATEST)
        ]
        return history.selectExpr(
            *quote_all(payload_cols), *version_cols, "to_lsn IS NULL AS is_current"
        ).withColumnRenamed(LSN, "from_lsn")


@dataclass(frozen=True)
class IncrementalAggregate:
    """Incrementally maintained counts and sums per group of a `base` table.

    `contributions` maps base rows to the `groups` columns, a `count` column set to 1, and any other columns
    to sum, which should be non-null and of exact numeric types. A refresh adds the contributions of files added to
    the base table and subtracts those of removed files, so it needs neither before-images nor a join. Refresh before
    the base table's superseded files are cleaned up.
    """

    table: Table
    base: Table
    groups: Sequence[str]
    count: str
    contributions: Callable[[DataFrame], DataFrame]

    def refresh(self, changed_keys: DataFrame | None = None) -> DataFrame:
        """Apply pending base table changes and return the new values of changed groups, with 0 for emptied groups.

        `changed_keys` optionally holds the key columns of the last batch merged into the base table. If that merge is
        the only pending commit, unchanged rows that it copied into new files are skipped.
        """
        initial_version = self.table.version()
        applied_version = initial_version.marks.get(_APPLIED_VERSION_KEY, 0)
        base_version = self.base.version().number
        if applied_version != base_version:
            diff_dfs = self.base.difference(applied_version, base_version)
            if (
                changed_keys is not None
                and applied_version
                and applied_version + 1 == base_version
            ):
                keys = changed_keys.columns
                range_filter = build_range_filter(changed_keys, changed_keys.columns[0])
                diff_dfs = [
                    match_keys(df.filter(range_filter), changed_keys, keys)
                    for df in diff_dfs
                ]
            removed, added = map(self.contributions, diff_dfs)
            negated = removed.withColumns(
                {name: -col(quote(name)) for name in self._totals(removed)}
            )
            has_changed = " OR ".join(
                f"{name} != 0" for name in quote_all(self._totals(removed))
            )
            deltas = ScratchStore(self.table.spark).save(
                add_totals(added, negated, self.groups).filter(has_changed)
            )
            self.table.merge(
                deltas,
                self.groups,
                lambda stored: add_totals(stored, deltas, self.groups).filter(
                    f"{quote(self.count)} != 0"
                ),
                marks={_APPLIED_VERSION_KEY: base_version},
            )
        return self._updates(
            *self.table.difference(initial_version.number, self.table.version().number)
        )

    def _totals(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.groups]

    def _updates(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        totals = struct(*quote_all(self._totals(new_df)))
        zeros = struct(
            *(
                lit(0).cast(new_df.schema[name].dataType).alias(name)
                for name in self._totals(new_df)
            )
        )
        group_cols = quote_all(self.groups)
        return (
            old_df.select(*group_cols, totals.alias("__old"))
            .unionByName(
                new_df.select(*group_cols, totals.alias("__new")),
                allowMissingColumns=True,
            )
            .groupBy(*group_cols)
            .agg(
                *(
                    coalesce(F.max(name), zeros).alias(name)
                    for name in ("__old", "__new")
                )
            )
            .filter("__old != __new")
            .select(*group_cols, "__new.*")
        )


@dataclass(frozen=True)
class JoinSide:
    """A replicated table and the mapping from its column names to those in the joined table."""

    sync: TableSync
    names: dict[str, str]

    @property
    def keys(self) -> list[str]:
        return [self.names[key] for key in self.sync.keys]

    def rows(self) -> DataFrame:
        return (
            self.sync.replica.read()
            .select(*quote_all(self.names))
            .toDF(*self.names.values())
        )

    def changed_keys(self, log_range: LogRange) -> DataFrame:
        changes = normalise(
            self.sync.source.changes(self.sync.spec.source_table, log_range)
        )
        return changes.select(*quote_all(self.sync.keys)).toDF(*self.keys)


@dataclass(frozen=True)
class IncrementalJoin:
    """An incrementally maintained join of child rows to their parents, for two tables from the same connection.

    The child's foreign key must be mapped to the same name as the parent's key.
    """

    table: Table
    children: JoinSide
    parents: JoinSide

    def run(
        self, end_lsn: str | None = None, sync_time: datetime | None = None
    ) -> None:
        """Sync both replicas to `end_lsn`, then commit the joined table atomically so no partial update is visible."""
        end_lsn = end_lsn or self.children.sync.source.log_end()
        applied_lsn = self.table.mark(_APPLIED_LSN_KEY)
        if applied_lsn is not None and applied_lsn >= end_lsn:
            return
        results = map_concurrently(
            self.table.spark,
            lambda side: side.sync.run(end_lsn, sync_time),
            [self.children, self.parents],
        )
        if any(result.saved_lsn != end_lsn for result in results):
            raise ConfigurationError(f"a replica is already past {end_lsn}")

        children = self.children.rows()
        join_keys = self.parents.keys
        hot_keys = HotKeys.find(children, join_keys)
        if applied_lsn is None:
            self.table.replace(
                salted_join(children, self.parents.rows(), join_keys, hot_keys),
                {_APPLIED_LSN_KEY: end_lsn},
            )
            return

        log_range = LogRange(applied_lsn, end_lsn)
        child_keys = self.children.keys
        affected_children = salted_join(
            children,
            self.parents.changed_keys(log_range).distinct(),
            join_keys,
            hot_keys,
            "left_semi",
        )
        affected_keys = ScratchStore(self.table.spark).save(
            self.children.changed_keys(log_range)
            .union(affected_children.select(*quote_all(child_keys)))
            .distinct()
        )
        rejoined = salted_join(
            children.join(affected_keys, child_keys, "left_semi"),
            self.parents.rows(),
            join_keys,
            hot_keys,
        )
        self.table.merge(
            affected_keys,
            child_keys,
            lambda stored: stored.join(
                affected_keys, child_keys, "left_anti"
            ).unionByName(rejoined),
            marks={_APPLIED_LSN_KEY: end_lsn},
        )

    def read(self) -> DataFrame:
        output_cols = dict.fromkeys(
            [*self.children.names.values(), *self.parents.names.values()]
        )
        return self.table.read().select(*quote_all(output_cols))
