"""Sync all configured tables in a single run."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.errors import ConfigurationError, MirrorlogError, SyncFailedError
from mirrorlog.functions.positions import ZERO_POSITION, require_position
from mirrorlog.operators.normalise import current_sync_time
from mirrorlog.plans.specs import TableSpec, get_target_owner_indices
from mirrorlog.plans.table_sync import SyncMode, TableSync
from mirrorlog.session import map_concurrently, create_small_df
from mirrorlog.sinks.warehouse import Warehouse
from mirrorlog.sources.base import ChangeSource

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableOutcome:
    """The sync outcome for one table. A failed table has an `error` but no LSN or row count."""

    spec: TableSpec
    mode: SyncMode
    saved_lsn: str | None = None
    replica_rows: int | None = None
    error: str | None = None

    @property
    def failed(self) -> bool:
        return self.mode is SyncMode.FAILED


@dataclass(frozen=True)
class RunReport:
    """The per-table outcomes of a run, in spec order."""

    outcomes: Sequence[TableOutcome]

    @property
    def failed(self) -> bool:
        return any(outcome.failed for outcome in self.outcomes)

    def raise_for_failures(self) -> None:
        if self.failed:
            failures = [
                f"{outcome.spec.source_table}: {outcome.error}"
                for outcome in self.outcomes
                if outcome.failed
            ]
            raise SyncFailedError("; ".join(failures))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark,
            [
                (
                    o.spec.spec_id,
                    *o.spec.target,
                    o.mode.value,
                    o.replica_rows,
                    o.saved_lsn,
                    o.error,
                )
                for o in self.outcomes
            ],
            "spec_id bigint, target_dataset string, target_table string, sync_mode string,"
            " replica_rows bigint, saved_lsn string, error string",
        )


def sync_tables(
    specs: Sequence[TableSpec],
    connect: Callable[[str | None], ChangeSource],
    warehouse: Warehouse,
    *,
    connection_id: str | None = None,
    bound: str | None = None,
    sync_time: datetime | None = None,
    concurrent_tables: int = 8,
    count_rows: bool = False,
) -> RunReport:
    """Sync all active specs, optionally filtered by `connection_id`. One table's failure does not stop the rest.

    The run syncs up to the LSN `bound`, which defaults to the end of each connection's log. That LSN is read once, so
    all replicas of a connection end at the same transaction. An LSN is specific to one log, so a non-zero `bound` is
    rejected for multiple connections, or if it is past the end of the log. Only the first spec for a target may write
    to it. `count_rows` adds each replica's row count to the report, which requires opening all its files.
    """
    spark = warehouse.spark
    sync_time = sync_time or current_sync_time(spark)
    owner_indices = get_target_owner_indices(specs)
    selected_specs = {
        index: spec for index, spec in enumerate(specs) if spec.is_due(connection_id)
    }
    conn_ids = list({spec.connection_id for spec in selected_specs.values()})
    if bound not in (None, ZERO_POSITION) and len(conn_ids) > 1:
        raise ConfigurationError(
            "a bound is a position in one log, so it needs a single connection"
        )

    def open_connection(conn_id: str | None) -> tuple[ChangeSource, str] | Exception:
        try:
            source = connect(conn_id)
            return source, _resolve_upper_bound(source, bound)
        except Exception as error:
            return error

    connections = dict(
        zip(conn_ids, map_concurrently(spark, open_connection, conn_ids), strict=True)
    )

    def sync_table(index: int) -> TableOutcome:
        spec = selected_specs[index]
        connection = connections[spec.connection_id]
        if isinstance(connection, Exception):
            return _build_failed_outcome(spec, connection)
        if index not in owner_indices:
            return _build_failed_outcome(
                spec,
                ConfigurationError(f"an earlier spec already writes to {spec.target}"),
            )
        source, end_lsn = connection
        try:
            sync = TableSync(source, warehouse, spec)
            result = sync.run(end_lsn, sync_time)
            row_count = sync.replica.read().count() if count_rows else None
            return TableOutcome(spec, result.mode, result.saved_lsn, row_count)
        except Exception as error:
            return _build_failed_outcome(spec, error)

    return RunReport(
        map_concurrently(spark, sync_table, selected_specs, concurrent_tables)
    )


def _resolve_upper_bound(source: ChangeSource, bound: str | None) -> str:
    """Return the LSN to sync up to: `bound` if given, otherwise the end of the log.

    A bound past the end of the log is rejected, because saving it would skip changes later committed below it.
    """
    if bound == ZERO_POSITION:
        return bound
    end_lsn = source.log_end()
    if bound is not None and require_position(bound) > end_lsn:
        raise ConfigurationError(f"the log ends at {end_lsn}, before the bound {bound}")
    return bound or end_lsn


def _build_failed_outcome(spec: TableSpec, error: Exception) -> TableOutcome:
    exc_info = None if isinstance(error, MirrorlogError) else error
    logger.error(
        "%s was not synced to %s: %s",
        spec.source_table,
        spec.target,
        error,
        exc_info=exc_info,
    )
    return TableOutcome(spec, SyncMode.FAILED, error=str(error))
