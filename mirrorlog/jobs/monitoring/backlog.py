"""LSN bounds of the change logs and the sync backlog of each replica."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.functions.envelope import COMMIT_TIME, LOG_ORDER, LSN
from mirrorlog.functions.positions import ZERO_POSITION, LogRange
from mirrorlog.jobs.chain import (
    ALL_TABLES,
    CONNECTIONS,
    TRANSACTION_KEY,
    ChainDataset,
    ChainTable,
)
from mirrorlog.operators.normalise import rename_envelope
from mirrorlog.session import map_concurrently, create_small_df
from mirrorlog.sinks.state import parse_state_lsn


def _get_log_end_positions(chain: ChainDataset) -> dict[str, str]:
    return dict(
        map_concurrently(
            chain.spark, lambda name: (name, chain.source(name).log_end()), CONNECTIONS
        )
    )


def log_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's LSN range, row and distinct change counts, and number of rows past the end of its log."""
    chain = ChainDataset(spark, data_dir)
    end_lsns = _get_log_end_positions(chain)

    def compute_bounds(table: ChainTable) -> DataFrame:
        end_lsn = end_lsns[table.connection]
        rows_per_change = (
            rename_envelope(chain.raw_changes(table)).groupBy(*LOG_ORDER).count()
        )
        return rows_per_change.selectExpr(
            f"'{table.connection}' AS connection_id",
            f"lower(hex(min({LSN}))) AS min_lsn",
            f"lower(hex(max({LSN}))) AS max_lsn",
            f"'{end_lsn}' AS log_end_lsn",
            "coalesce(sum(count), 0) AS stored_rows",
            "count(*) AS distinct_changes",
            f"coalesce(sum(count) FILTER (WHERE {LSN} > X'{end_lsn}'), 0) AS rows_past_end",
        )

    return chain.per_feed(ALL_TABLES, compute_bounds)


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes pending for the next run of each configured table with a known source.

    `log_gap` flags a saved LSN that is older than the earliest LSN retained in the log.
    """
    chain = ChainDataset(spark, data_dir)
    end_lsns = _get_log_end_positions(chain)
    start_lsns = dict(
        map_concurrently(
            spark, lambda name: (name, chain.source(name).log_start()), CONNECTIONS
        )
    )
    tables_by_source = {
        (table.connection, table.source_table): table for table in ALL_TABLES
    }
    min_saved_lsns = {table: end_lsns[table.connection] for table in ALL_TABLES}
    rows = []
    for spec, state_json in chain.specs():
        if table := tables_by_source.get((spec.connection_id, spec.source_table)):
            saved_lsn = parse_state_lsn(state_json)
            min_saved_lsns[table] = min(
                min_saved_lsns[table], saved_lsn or ZERO_POSITION
            )
            rows.append(
                (
                    spec.spec_id,
                    table.feed,
                    saved_lsn,
                    end_lsns[table.connection],
                    start_lsns[table.connection],
                )
            )
    specs = create_small_df(
        spark,
        rows,
        "spec_id bigint, feed string, saved_lsn string, bound_lsn string, log_start string",
    )

    pending_ranges = {
        table: LogRange(lsn, end_lsns[table.connection])
        for table, lsn in min_saved_lsns.items()
    }
    transactions = (
        chain.distinct_feeds(ALL_TABLES, *LOG_ORDER, spans=pending_ranges)
        .groupBy("feed", *TRANSACTION_KEY)
        .count()
    )
    pending = (
        chain.with_commit_time(transactions)
        .join(specs, "feed")
        .filter(f"saved_lsn IS NULL OR {LSN} > unhex(saved_lsn)")
        .groupBy("spec_id")
        .agg(
            F.sum("count").alias("pending_changes"),
            F.min(COMMIT_TIME).alias("oldest_pending"),
        )
    )
    return specs.join(pending, "spec_id", "left").selectExpr(
        "spec_id",
        "saved_lsn",
        "bound_lsn",
        "coalesce(pending_changes, 0) AS pending_changes",
        "oldest_pending",
        "(saved_lsn < log_start) IS TRUE AS log_gap",
    )
