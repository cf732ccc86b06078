"""Sync jobs for the tables configured in `table_specs`."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.positions import ZERO_POSITION
from mirrorlog.jobs.chain import ChainDataset, run_time
from mirrorlog.plans.specs import TableSpec, get_target_owner_indices
from mirrorlog.plans.sync_job import sync_tables
from mirrorlog.plans.table_sync import TableSync
from mirrorlog.session import map_concurrently, create_small_df


def multi_table_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load each active table at position zero, sync it to the end of its log, and return one row per table.

    A table failure is logged and reported. It marks the run as failed but does not block the other tables.
    """
    chain = ChainDataset(spark, data_dir, workspace)
    warehouse = chain.warehouse()
    specs = [replace(spec, staged=False) for spec, _ in chain.specs()]
    load_report = sync_tables(
        specs,
        chain.source,
        warehouse,
        bound=ZERO_POSITION,
        sync_time=run_time(1),
        count_rows=True,
    )
    sync_report = sync_tables(
        specs, chain.source, warehouse, sync_time=run_time(2), count_rows=True
    )
    return create_small_df(
        spark,
        [
            (
                sync_outcome.spec.spec_id,
                "failed" if load_outcome.failed or sync_outcome.failed else "ok",
                load_outcome.replica_rows,
                sync_outcome.replica_rows,
                sync_outcome.saved_lsn,
                load_report.failed or sync_report.failed,
            )
            for load_outcome, sync_outcome in zip(
                load_report.outcomes, sync_report.outcomes, strict=True
            )
        ],
        "spec_id bigint, status string, loaded_rows bigint, final_rows bigint, saved_lsn string,"
        " run_failed boolean",
    )


def connection_sync(
    spark: SparkSession, data_dir: str, connection_id: str = "acc"
) -> DataFrame:
    """Initialise one connection's tables from their configured state records, then sync that connection once.

    Returns one row with the sync outcome for each of the connection's active tables.
    """
    chain = ChainDataset(spark, data_dir)
    warehouse = chain.warehouse()
    spec_entries = [
        (replace(spec, staged=False), state_json) for spec, state_json in chain.specs()
    ]
    specs = [spec for spec, _ in spec_entries]

    def initialise_table(entry: tuple[TableSpec, str | None]) -> None:
        spec, state_json = entry
        if spec.is_due(connection_id):
            # Invalid specs are reported by sync_tables below.
            with suppress(ConfigurationError):
                TableSync(chain.source(connection_id), warehouse, spec).take_over(
                    state_json, run_time(1)
                )

    map_concurrently(
        spark,
        initialise_table,
        [spec_entries[index] for index in get_target_owner_indices(specs)],
    )
    report = sync_tables(
        specs,
        chain.source,
        warehouse,
        connection_id=connection_id,
        sync_time=run_time(2),
        count_rows=True,
    )
    return report.to_frame(spark).select(
        "spec_id", "sync_mode", "replica_rows", "saved_lsn"
    )
