"""Sync a single table: load its snapshot on the first run, then merge changes incrementally."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mirrorlog.functions.columns import resolve_columns
from mirrorlog.functions.envelope import payload_columns
from mirrorlog.functions.positions import ZERO_POSITION, LogRange, require_position
from mirrorlog.operators.drift import MISSING_COLUMNS_COL, validate_condition_columns
from mirrorlog.operators.merge import normalise_latest_changes, select_latest_changes
from mirrorlog.operators.normalise import normalise, normalise_snapshot, with_sync_time
from mirrorlog.operators.shaping import (
    delete_unless,
    select_payload_columns,
    mark_soft_deletes,
    filter_updates_by_mask,
)
from mirrorlog.plans.rebuild import (
    get_reload_lsn,
    validate_retention,
    build_full_load_batch,
)
from mirrorlog.plans.specs import TableSpec
from mirrorlog.sinks.state import parse_state_lsn
from mirrorlog.sinks.warehouse import Warehouse, stage_batch
from mirrorlog.sources.base import ChangeSource

logger = logging.getLogger(__name__)


class SyncMode(StrEnum):
    """The type of sync performed for a table."""

    LOAD = "load"  # There was no replica, so the snapshot was loaded.
    RELOAD = (
        "reload"  # The replica was rebuilt from the snapshot and subsequent changes.
    )
    MERGE = "merge"  # The changes since the saved LSN were merged.
    REPLAY = (
        "replay"  # There was no valid saved LSN, so all retained changes were merged.
    )
    ADVANCE = (
        "advance"  # Only other tables had changed, so only the saved LSN was advanced.
    )
    IDLE = "idle"  # The log had not advanced, so nothing was read or written.
    FAILED = "failed"


@dataclass(frozen=True)
class SyncResult:
    mode: SyncMode
    saved_lsn: str


class TableSync:
    """Keeps the replica of `spec` in sync with its source. All state is persisted in the warehouse.

    Rows are committed before the LSN is saved. If a run fails in between, the next run writes the same rows
    again. The spec is validated on construction, before anything is written. `scrub` can transform each
    normalised batch before any of it is stored.
    """

    def __init__(
        self,
        source: ChangeSource,
        warehouse: Warehouse,
        spec: TableSpec,
        scrub: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> None:
        spec.check()
        self.source = source
        self.spec = spec
        self.keys = resolve_columns(spec.primary_key, source.columns(spec.source_table))
        self.replica, self.staging = warehouse.target(
            *spec.target, self.keys, spec.shared_format, keep_deletes=spec.soft_delete
        )
        self.position = warehouse.position(spec.connection_id, *spec.target)
        self._scrub = scrub

    def run(
        self, bound: str | None = None, sync_time: datetime | None = None
    ) -> SyncResult:
        """Sync up to the LSN `bound`, which defaults to the end of the log before any rows are read.

        Changes committed during the read are above the bound and are left for the next run.
        """
        bound = self.source.log_end() if bound is None else require_position(bound)
        if self.position.is_reloading():
            return self.reload(sync_time)
        if not self.replica.exists():
            # Clear any stale LSN from a previous replica, in case this run fails before saving its own.
            self.position.clear()
            return self._load(bound, sync_time)

        self.replica.refresh()
        saved_lsn = self.position.load()
        if saved_lsn is None:
            oldest_lsn = self.source.oldest_position(self.spec.source_table)
            self.merge_range(LogRange.starting_at(oldest_lsn, bound), sync_time)
            return self._save(SyncMode.REPLAY, bound)
        validate_retention(self.source, self.spec, saved_lsn)
        if saved_lsn >= bound:
            return SyncResult(SyncMode.IDLE, saved_lsn)
        has_changes = self.merge_range(LogRange(saved_lsn, bound), sync_time)
        # The source may have purged part of the range while it was being read.
        validate_retention(self.source, self.spec, saved_lsn)
        return self._save(SyncMode.MERGE if has_changes else SyncMode.ADVANCE, bound)

    def reload(self, sync_time: datetime | None = None) -> SyncResult:
        """Rebuild the replica from the snapshot and subsequent changes, for example after a gap in the log.

        Readers see the old rows until the new ones are committed atomically. If the reload fails, the next run retries
        it. The reload is rejected before any writes if the retained log does not extend back to the snapshot.
        """
        bound = self.source.log_end()
        snapshot_lsn = get_reload_lsn(self.source, self.spec) or bound
        log_range = LogRange(snapshot_lsn, max(snapshot_lsn, bound))
        batch = build_full_load_batch(self.source, self.spec, self.keys, log_range)
        self.position.begin_reload()
        self.replica.create(self._prepare(batch, log_range, sync_time))
        if log_range.after < log_range.upto:
            validate_retention(self.source, self.spec, snapshot_lsn)
        return self._save(SyncMode.RELOAD, log_range.upto)

    def take_over(
        self, state_json: str | None, sync_time: datetime | None = None
    ) -> None:
        """Migrate from another deployment: rebuild the replica up to its saved LSN and import its state record.

        If the record has no valid LSN, only the snapshot is loaded and the next run replays all retained changes.
        """
        log_range = LogRange(upto=parse_state_lsn(state_json) or ZERO_POSITION)
        batch = build_full_load_batch(self.source, self.spec, self.keys, log_range)
        self.replica.create(self._prepare(batch, log_range, sync_time))
        if state_json is not None:
            self.position.adopt(state_json)

    def merge_range(
        self, log_range: LogRange, sync_time: datetime | None = None
    ) -> bool:
        """Merge the changes in `log_range` without updating the saved LSN. Return False if there were none."""
        changes = self.source.changes(self.spec.source_table, log_range)
        if changes.isEmpty():
            return False
        if self.spec.staged or not self.spec.is_full_copy:
            latest_df = select_latest_changes(
                self._prepare(normalise(changes), log_range, sync_time), self.keys
            )
        else:
            latest_df = self._prepare(
                normalise_latest_changes(changes, self.keys), log_range, sync_time
            )
        self.replica.apply(latest_df, allow_new_columns=self.spec.allow_new_columns)
        return True

    def _load(self, bound: str, sync_time: datetime | None) -> SyncResult:
        snapshot_df = normalise_snapshot(
            self.source.snapshot(self.spec.source_table, self.keys)
        )
        self.replica.create(
            self._prepare(snapshot_df, LogRange(upto=ZERO_POSITION), sync_time)
        )
        return self._save(
            SyncMode.LOAD,
            self.source.snapshot_position(self.spec.source_table) or bound,
        )

    def _prepare(
        self, batch: DataFrame, log_range: LogRange, sync_time: datetime | None
    ) -> DataFrame:
        """Apply the spec's options, add the sync time and stage if enabled. Excluded columns are never written."""
        spec = self.spec
        payload_cols = payload_columns(batch)
        columns = (
            [*self.keys, *resolve_columns(spec.columns, payload_cols)]
            if spec.columns
            else payload_cols
        )
        if MISSING_COLUMNS_COL in batch.columns and not spec.is_full_copy:
            # These options keep only the latest change per key. Update masks are unreliable here, because column
            # ordinals differ between schema versions.
            batch = select_latest_changes(batch, self.keys)
            if spec.row_filter:
                validate_condition_columns(spec.row_filter, batch)
        elif spec.trust_update_mask:
            batch = filter_updates_by_mask(batch, columns)
        if spec.row_filter:
            batch = delete_unless(batch, self.keys, expr(spec.row_filter))
        batch = select_payload_columns(batch, columns)
        if spec.soft_delete:
            commits = self.source.commits(log_range)
            # A snapshot has no deletes, so pass an empty commits DataFrame to let the planner eliminate the join.
            batch = mark_soft_deletes(
                batch,
                self.keys,
                commits.limit(0) if log_range.upto == ZERO_POSITION else commits,
            )
        batch = with_sync_time(self._scrub(batch), sync_time)
        return stage_batch(self.staging, [batch]) if spec.staged else batch

    def _save(self, mode: SyncMode, lsn: str) -> SyncResult:
        self.position.save(lsn)
        logger.info("%s: %s up to %s", self.spec.source_table, mode, lsn)
        return SyncResult(mode, lsn)
