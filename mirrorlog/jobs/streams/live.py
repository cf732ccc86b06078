"""Streaming jobs that maintain aggregates, sessions, joins and alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, window

from mirrorlog.functions.envelope import (
    AFTER_UPDATE,
    BEFORE_UPDATE,
    DELETE,
    INSERT,
    LOG_ORDER,
    LSN,
    OPERATION,
    SEQVAL,
    has_operation,
    is_delete,
    is_live,
)
from mirrorlog.functions.positions import LogRange
from mirrorlog.jobs.chain import (
    BILLS,
    IN_ORDER,
    LEDGER,
    LINES,
    OUT_OF_ORDER,
    STOCK,
    ChainDataset,
    ChainTable,
)
from mirrorlog.operators.frames import filter_not_null
from mirrorlog.session import new_workspace_path
from mirrorlog.sinks.table import Table
from mirrorlog.streaming.aggregates import SessionSink, TotalsSink
from mirrorlog.streaming.alerts import AlertSink
from mirrorlog.streaming.joins import TransactionJoinSink
from mirrorlog.streaming.journal import ChangeJournal
from mirrorlog.streaming.replay import replay_feed, replay_feeds


def _deliveries(
    chain: ChainDataset,
    table: ChainTable,
    *columns: str,
    spans: Sequence[LogRange] = IN_ORDER,
) -> list[DataFrame]:
    return [
        chain.changes(table, log_range).selectExpr(*columns, *LOG_ORDER)
        for log_range in spans
    ]


def signed_entries(changes: DataFrame) -> DataFrame:
    """Convert ledger changes to signed account deltas that retract old values and add new ones."""
    sign = when(has_operation(DELETE, BEFORE_UPDATE), -1).otherwise(1)
    return changes.select(
        "workstation_id",
        "account_id",
        sign.cast("long").alias("entry_count"),
        (sign * coalesce("amount", lit(0))).cast("decimal(38,4)").alias("balance"),
    )


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running balances per outlet and account from the ledger's before and after images."""
    root = new_workspace_path(spark, "balances")
    journal = ChangeJournal(Table(spark, f"{root}/journal"))
    group_columns = ["workstation_id", "account_id"]
    sink = TotalsSink(
        Table(spark, f"{root}/balances"), journal, group_columns, signed_entries
    )
    replay_feed(
        _deliveries(ChainDataset(spark, data_dir), LEDGER, *group_columns, "amount"),
        sink,
        root,
    )
    return sink.table.read()


def windowed_writes(changes: DataFrame) -> DataFrame:
    """Assign each write to its two sliding event-time windows (60-minute duration, 30-minute slide)."""
    return changes.withColumn(
        "window", window("modified_at", "60 minutes", "30 minutes")
    ).select(
        "workstation_id",
        col("window.start").alias("window_start"),
        has_operation(INSERT).cast("long").alias("insert_count"),
        has_operation(AFTER_UPDATE).cast("long").alias("update_count"),
    )


def stream_write_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each outlet's line inserts and updates in sliding windows, revising the counts for late-arriving data."""
    root = new_workspace_path(spark, "write-rates")
    journal = ChangeJournal(Table(spark, f"{root}/journal"))
    sink = TotalsSink(
        Table(spark, f"{root}/rates"),
        journal,
        ["workstation_id", "window_start"],
        windowed_writes,
    )
    replay_feed(
        _deliveries(
            ChainDataset(spark, data_dir), LINES, "workstation_id", "modified_at"
        ),
        sink,
        root,
        prepare=lambda stream: filter_not_null(
            stream.filter(has_operation(INSERT, AFTER_UPDATE)), ["modified_at"]
        ),
    )
    return sink.table.read()


def stream_outlet_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Group each outlet's bill writes into sessions using an inactivity gap of `gap_minutes`."""
    root = new_workspace_path(spark, "sessions")
    journal = ChangeJournal(Table(spark, f"{root}/journal"))
    sink = SessionSink(
        Table(spark, f"{root}/sessions"),
        journal,
        ["workstation_id"],
        "modified_at",
        gap_minutes,
    )
    columns = ["workstation_id", "modified_at"]
    replay_feed(
        _deliveries(ChainDataset(spark, data_dir), BILLS, *columns),
        sink,
        root,
        prepare=lambda stream: filter_not_null(stream.filter(is_live()), columns),
    )
    return sink.table.read()


def stream_transaction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the line and bill streams, matching each line change to its bill's row images in the same transaction."""
    chain = ChainDataset(spark, data_dir)
    root = new_workspace_path(spark, "transaction-join")
    sink = TransactionJoinSink(
        Table(spark, f"{root}/pairs"), Table(spark, f"{root}/journal"), ["bill_key"]
    )
    line_batches = _deliveries(chain, LINES, "fr_key AS bill_key", "pr_key", "amount")
    bill_batches = _deliveries(
        chain, BILLS, "pr_key AS bill_key", "status", "total_amount", spans=OUT_OF_ORDER
    )
    replay_feeds(
        zip(line_batches, bill_batches, strict=True), sink, root, prepare=sink.combine
    )
    return sink.table.read().selectExpr(
        LSN,
        "left.pr_key AS line_key",
        f"left.{SEQVAL} AS line_seqval",
        f"int(left.{OPERATION}) AS line_operation",
        "left.amount",
        "bill_key",
        f"right.{SEQVAL} AS bill_seqval",
        f"int(right.{OPERATION}) AS bill_operation",
        "right.status AS bill_status",
        "right.total_amount",
    )


def stockout_sink(spark: SparkSession, root: str) -> AlertSink:
    """Create the stock level alert sink. A delete sets the level to unknown; a null quantity leaves it unchanged."""
    quantity = col("quantity")
    return AlertSink(
        Table(spark, f"{root}/alerts"),
        levels=Table(spark, f"{root}/levels"),
        keys=STOCK.keys,
        level=when(is_delete(), "unknown")
        .when(quantity <= 0, "out")
        .when(quantity > 0, "stocked"),
        alerts={("stocked", "out"): "ran_out", ("out", "stocked"): "restocked"},
    )


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an item goes out of stock, and another when it is restocked."""
    root = new_workspace_path(spark, "stockout-alerts")
    sink = stockout_sink(spark, root)
    columns = ["pr_key", "workstation_id", "item_id", "quantity"]
    replay_feed(_deliveries(ChainDataset(spark, data_dir), STOCK, *columns), sink, root)
    return sink.table.read()
