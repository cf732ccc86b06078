"""Jobs that transform change feeds for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.functions.envelope import COMMIT_TIME, LSN, SEQVAL
from mirrorlog.functions.positions import WHOLE_LOG, LogRange
from mirrorlog.jobs.chain import (
    FIRST_CUTOFF,
    LEDGER,
    LINES,
    SECOND_CUTOFF,
    SNAPSHOT_POSITION,
    ChainDataset,
)
from mirrorlog.operators.commits import with_commit_time
from mirrorlog.operators.feeds import (
    build_change_events,
    compute_net_changes,
    build_compensating_changes,
)
from mirrorlog.sinks.events import EventFolder


def net_changes(
    spark: SparkSession,
    data_dir: str,
    after: str = SNAPSHOT_POSITION,
    upto: str = SECOND_CUTOFF,
) -> DataFrame:
    """Reduce a range of the bill line feed to at most one net insert, update or delete per line."""
    return compute_net_changes(
        ChainDataset(spark, data_dir).changes(LINES, LogRange(after, upto)), LINES.keys
    )


def undo_range_feed(
    spark: SparkSession,
    data_dir: str,
    after: str = FIRST_CUTOFF,
    upto: str = "00020010000000000000",
) -> DataFrame:
    """Return the compensating changes that would roll back a faulty log range for the bill lines."""
    chain = ChainDataset(spark, data_dir)
    earlier_range, faulty_range, later_range = WHOLE_LOG.cut_at(after, upto)
    return build_compensating_changes(
        chain.entries(LINES, earlier_range),
        chain.changes(LINES, faulty_range),
        chain.changes(LINES, later_range),
        LINES.keys,
    )


def change_event_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Publish ledger changes as JSON events with before and after images, then read back and return the events.

    With a workspace, the export is incremental: each call publishes only changes after the last published LSN.
    """
    chain = ChainDataset(spark, data_dir, workspace)
    sink = EventFolder(spark, chain.folder("ledger-events"))
    log_range = LogRange(sink.published_upto(), chain.feed_end(LEDGER))
    commits = chain.source(LEDGER.connection).commits(log_range)
    events = with_commit_time(
        build_change_events(chain.changes(LEDGER, log_range), LEDGER.keys), commits
    )
    if log_range.after is None or log_range.after < log_range.upto:
        sink.publish(events, log_range.upto)
    return sink.read(events.schema).selectExpr(
        *LEDGER.keys,
        LSN,
        SEQVAL,
        "event_type",
        "before IS NOT NULL AS has_before",
        "after IS NOT NULL AS has_after",
        "before.account_id AS before_account_id",
        "after.account_id AS after_account_id",
        "before.amount AS before_amount",
        "after.amount AS after_amount",
        COMMIT_TIME,
    )
