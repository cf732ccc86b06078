"""Replay stored changes through a streaming sink to backfill a new consumer."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from mirrorlog.functions.positions import LogRange
from mirrorlog.session import map_concurrently
from mirrorlog.sinks.files import path_segment
from mirrorlog.sources.json_export import LINE, stream_lines
from mirrorlog.sources.parquet import ParquetSource, append_to_feed
from mirrorlog.streaming.runner import BatchSink, drain_stream


class ReplayedSource:
    """Exposes a `source` with the snapshots of `original` and feeds under `root`, populated one LSN range at a time."""

    def __init__(self, original: ParquetSource, root: str) -> None:
        self._stored = original
        tables = {
            name: replace(files, changes=f"{root}/{path_segment(name)}")
            for name, files in original.tables.items()
        }
        self.source = replace(original, tables=tables)

    def land(self, tables: Sequence[str], lsn_range: LogRange) -> None:
        map_concurrently(
            self._stored.spark,
            lambda table: append_to_feed(
                self._stored.scan(table, lsn_range), self.source.tables[table].changes
            ),
            tables,
        )


def replay_feeds(
    batches: Iterable[Sequence[DataFrame]],
    sink: BatchSink,
    root: str,
    prepare: Callable[..., DataFrame],
) -> None:
    """Write each batch (one DataFrame per feed) and restart the stream to process it.

    Each feed is streamed from its own directory under `root`; `prepare` combines the streams into the sink's input.
    """
    for batch in batches:
        streams = []
        for feed_index, df in enumerate(batch):
            landing_dir = f"{root}/inbox-{feed_index}"
            df.write.mode("append").parquet(landing_dir)
            streams.append(
                df.sparkSession.readStream.schema(df.schema).parquet(landing_dir)
            )
        drain_stream(prepare(*streams), sink, f"{root}/checkpoint")


def replay_feed(
    batches: Iterable[DataFrame],
    sink: BatchSink,
    root: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream,
) -> None:
    """Replay a single feed. See `replay_feeds`."""
    replay_feeds(([df] for df in batches), sink, root, prepare)


def land_lines(lines: DataFrame, landing_dir: str) -> None:
    """Append stored export lines to `landing_dir` as text files."""
    lines.select(LINE).write.mode("append").text(landing_dir)


def replay_lines(batches: Iterable[DataFrame], sink: BatchSink, root: str) -> None:
    """Replay export lines as text files. See `replay_feed`."""
    for lines in batches:
        land_lines(lines, f"{root}/inbox")
        drain_stream(
            stream_lines(lines.sparkSession, f"{root}/inbox"),
            sink,
            f"{root}/checkpoint",
        )
