"""Steps that normalise source rows to the storage schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.functions.positions import LogRange
from mirrorlog.jobs.chain import (
    BILLS,
    FIRST_CUTOFF,
    LEDGER,
    MENU,
    SNAPSHOT_POSITION,
    STOCK,
    ChainDataset,
    run_time,
)
from mirrorlog.operators.normalise import (
    hex_encode_binary_columns,
    normalise_snapshot,
    cast_to_stored_types,
    rename_envelope,
    with_sync_date,
    with_sync_time,
)
from mirrorlog.sinks.warehouse import stage_batch


def snapshot_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bill snapshot as inserts at position zero, so any logged change takes precedence."""
    return normalise_snapshot(ChainDataset(spark, data_dir).raw_snapshot(BILLS))


def envelope_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the `__$` column prefix with `cdc_` in the ledger feed, leaving values unchanged."""
    return rename_envelope(ChainDataset(spark, data_dir).raw_changes(LEDGER))


def binary_to_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the menu feed's log positions, update masks and thumbnails as lowercase hex."""
    return hex_encode_binary_columns(
        rename_envelope(ChainDataset(spark, data_dir).raw_changes(MENU))
    )


def schema_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ledger feed's envelope columns to their storage types, including all-null columns."""
    return cast_to_stored_types(
        hex_encode_binary_columns(envelope_rename(spark, data_dir))
    )


def sync_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sync run's timestamp to the stock feed."""
    return with_sync_time(ChainDataset(spark, data_dir).changes(STOCK), run_time(1))


def sync_date_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu snapshot with the sync date partition column assigned by the initial load."""
    return with_sync_date(
        with_sync_time(ChainDataset(spark, data_dir).snapshot(MENU), run_time(1))
    )


def staging_load(
    spark: SparkSession,
    data_dir: str,
    split_lsns: Sequence[str] = ("0001ffa0000000000000",),
) -> DataFrame:
    """Stage a range of the bill feed in chunks, overwriting the previous batch, and return the staging table.

    Staging contains only the new batch, exactly as read, including duplicates, superseded changes and deletes.
    """
    chain = ChainDataset(spark, data_dir)
    staging = chain.warehouse().staging(*BILLS.spec().target)
    previous_range, new_range = LogRange(upto=FIRST_CUTOFF).cut_at(SNAPSHOT_POSITION)
    stage_batch(
        staging, [with_sync_time(chain.changes(BILLS, previous_range), run_time(1))]
    )
    return stage_batch(
        staging,
        [
            with_sync_time(chain.changes(BILLS, chunk), run_time(2))
            for chunk in new_range.cut_at(*split_lsns)
        ],
    )
