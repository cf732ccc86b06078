"""Replicate configured tables with streaming queries instead of scheduled runs."""

import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from mirrorlog.errors import ConfigurationError, SyncFailedError
from mirrorlog.functions.columns import resolve_columns
from mirrorlog.functions.positions import LogRange
from mirrorlog.operators.normalise import normalise_snapshot, with_sync_time
from mirrorlog.plans.rebuild import get_reload_lsn, build_full_load_batch
from mirrorlog.plans.specs import TableSpec
from mirrorlog.session import map_concurrently
from mirrorlog.sinks.replica import LsnGuardedReplica
from mirrorlog.sinks.warehouse import Warehouse
from mirrorlog.sources.base import ChangeSource
from mirrorlog.sources.parquet import FEED_FILE, ParquetSource
from mirrorlog.streaming.replication import ReplicaSink
from mirrorlog.streaming.runner import start_stream, await_termination

logger = logging.getLogger(__name__)


class TableStream:
    """Maintains a full replica of the table in `spec` from feed files, which may arrive late or be duplicated.

    A backlog is processed in batches of about `batch_bytes`, or in a single batch by default. Each batch commits a
    version. If `keep_versions` is set, the stream deletes files it wrote that only older versions reference, so
    readers must finish within that many batches. By default nothing is deleted.
    """

    def __init__(
        self,
        source: ChangeSource,
        warehouse: Warehouse,
        spec: TableSpec,
        batch_bytes: int | None = None,
        keep_versions: int | None = None,
    ) -> None:
        spec.check()
        if keep_versions is not None and keep_versions < 2:
            raise ConfigurationError(
                "a stream keeps two versions at least, or each batch would break its readers"
            )
        if not isinstance(source, ParquetSource):
            raise ConfigurationError(
                f"connection {spec.connection_id!r} has no files to follow"
            )
        if not spec.is_full_copy or spec.shared_format:
            raise ConfigurationError(
                f"a stream keeps a full copy of its own, so {spec.target} needs scheduled runs"
            )
        self.spec = spec
        self.keys = resolve_columns(spec.primary_key, source.columns(spec.source_table))
        self.replica = LsnGuardedReplica(
            warehouse.guarded_replica(*spec.target), self.keys
        )
        self._source = source
        self._batch_bytes = batch_bytes
        self._keep_versions = keep_versions
        self._checkpoint = warehouse.checkpoint(spec.connection_id, *spec.target)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Load the snapshot if there is no replica yet, then start or resume the stream. See `start_stream`."""
        table = self.spec.source_table
        if not self.replica.table.exists():
            self.replica.create(
                with_sync_time(normalise_snapshot(self._source.snapshot(table)))
            )
        self.replica.table.announce()
        sink = ReplicaSink(
            self.replica, self.spec.allow_new_columns, self._keep_versions
        )
        feed_files = self._source.stream_changes(table, self._batch_bytes).select(
            FEED_FILE
        )
        return start_stream(feed_files, sink, self._checkpoint, interval)

    def reload(self) -> None:
        """Atomically rebuild the replica from the snapshot and all later changes. The stream must be stopped."""
        lsn_range = LogRange(after=get_reload_lsn(self._source, self.spec))
        self.replica.create(
            with_sync_time(
                build_full_load_batch(self._source, self.spec, self.keys, lsn_range)
            )
        )


def follow_tables(streams: Sequence[TableStream], interval: str | None = None) -> None:
    """Run streams concurrently until all terminate, then raise any failures. One failure does not stop the rest."""
    if len({stream.spec.target for stream in streams}) < len(streams):
        raise ConfigurationError("two specs write to the same target")

    def run_and_capture_error(stream: TableStream) -> str | None:
        try:
            await_termination(stream.start(interval))
        except Exception as error:
            logger.exception("the stream to %s failed", stream.spec.target)
            return f"{stream.spec.source_table}: {error}"
        return None

    if streams:
        spark = streams[0].replica.table.spark
        failures = list(
            filter(
                None,
                map_concurrently(
                    spark, run_and_capture_error, streams, workers=len(streams)
                ),
            )
        )
        if failures:
            raise SyncFailedError("; ".join(failures))
