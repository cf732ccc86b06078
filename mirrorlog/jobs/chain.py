"""The restaurant chain's two databases, `pos` (point of sale) and `acc` (accounting), extracted to one directory."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.envelope import LSN
from mirrorlog.functions.positions import WHOLE_LOG, LogRange
from mirrorlog.operators.commits import with_commit_time
from mirrorlog.operators.frames import union_labelled
from mirrorlog.operators.latest import get_current_rows
from mirrorlog.operators.normalise import normalise, normalise_snapshot, rename_envelope
from mirrorlog.operators.skew import HotKeys, repartition_unless_skewed
from mirrorlog.plans.specs import TableSpec, read_spec_table
from mirrorlog.plans.table_sync import TableSync
from mirrorlog.session import new_workspace_path
from mirrorlog.sinks.replica import LsnGuardedReplica
from mirrorlog.sinks.warehouse import Warehouse
from mirrorlog.sources.json_export import ExportSchema
from mirrorlog.sources.parquet import Extract, ParquetSource

# The LSN saved with the snapshots (4 January 2024, noon), and the two cutoff LSNs that split the month into runs.
SNAPSHOT_POSITION = "0001ff38000000000000"
FIRST_CUTOFF = "00020000000000000000"
SECOND_CUTOFF = "00020080000000000000"

AFTER_SNAPSHOT = LogRange(after=SNAPSHOT_POSITION)
EARLY, MIDDLE, LATE = WHOLE_LOG.cut_at(FIRST_CUTOFF, SECOND_CUTOFF)
IN_ORDER = (EARLY, MIDDLE, LATE)
OUT_OF_ORDER = (EARLY, LATE, MIDDLE)

CONNECTIONS = ("pos", "acc")
# LSNs are not unique across the two logs, so the key includes the connection.
TRANSACTION_KEY = ("connection_id", LSN)


def run_time(run_no: int) -> datetime:
    """Return a deterministic `sync_time` for a job's nth run: one run per day from 1 February 2024."""
    return datetime(2024, 2, 1) + timedelta(days=run_no - 1)


@dataclass(frozen=True)
class ChainTable:
    """A source table definition. The `acc` tables were empty at the start of the year and have no snapshot."""

    name: str
    connection: str
    keys: tuple[str, ...]
    payload: str
    envelope: str = (
        "raw_start_lsn binary, raw_seqval binary, raw_operation int, raw_update_mask binary"
    )

    @property
    def source_table(self) -> str:
        return f"dbo.{self.name.upper()}"

    @property
    def feed(self) -> str:
        return f"{self.name}_changes"

    @property
    def snapshot(self) -> str:
        return f"{self.name}_snapshot"

    def spec(self, **options) -> TableSpec:
        """Build the table's spec, with primary key columns in upper case to match the source."""
        primary_key = [key.upper() for key in self.keys]
        return TableSpec(
            self.connection,
            self.source_table,
            self.connection,
            self.name,
            primary_key,
            **options,
        )


BILLS = ChainTable(
    "sale",
    "pos",
    ("pr_key",),
    "pr_key bigint, workstation_id bigint, tran_date timestamp_ntz, cashier_id bigint, channel string,"
    " guests int, status string, total_amount decimal(18,2), gift_code bigint, card_token binary,"
    " note string, modified_at timestamp_ntz",
)
LINES = ChainTable(
    "sale_detail",
    "pos",
    ("pr_key",),
    "pr_key bigint, fr_key bigint, workstation_id bigint, item_id string, quantity decimal(12,3),"
    " unit_price decimal(18,2), discount_rate double, amount decimal(18,2), status string, note string,"
    " modified_at timestamp_ntz",
)
MENU = ChainTable(
    "menu_item",
    "pos",
    ("item_id", "workstation_id"),
    "item_id string, workstation_id bigint, item_name string, item_class_id string,"
    " unit_price decimal(18,2), is_active boolean, description string, thumbnail binary,"
    " modified_at timestamp_ntz",
)
LEDGER = ChainTable(
    "ledger",
    "acc",
    ("pr_key_ledger",),
    "pr_key_ledger bigint, voucher_id bigint, sale_key bigint, workstation_id bigint, tran_date date,"
    " account_id string, amount decimal(19,4), description string, modified_at timestamp_ntz",
    "raw_start_lsn binary, raw_end_lsn binary, raw_seqval binary, raw_operation int, raw_update_mask binary",
)
STOCK = ChainTable(
    "stock",
    "acc",
    ("pr_key",),
    "pr_key bigint, workstation_id bigint, item_id string, quantity decimal(18,3), unit_cost decimal(18,4),"
    " modified_at timestamp_ntz",
)
RECIPES = ChainTable(
    "bom",
    "acc",
    ("pr_key",),
    "pr_key bigint, workstation_id bigint, item_id string, material_id string, quantity decimal(12,4),"
    " modified_at timestamp_ntz",
)

POS_TABLES = (BILLS, LINES, MENU)
ACCOUNTING_TABLES = (LEDGER, STOCK, RECIPES)
ALL_TABLES = POS_TABLES + ACCOUNTING_TABLES
HIGH_VOLUME_TABLES = (BILLS, LINES, STOCK)

DINING_TABLES = ExportSchema(
    key={"area_id": "string", "dinner_table_id": "string", "workstation_id": "bigint"},
    values={"caption": "string", "seats": "int", "status": "string"},
)


@dataclass(frozen=True)
class ChainDataset:
    """Reads the chain's tables from `data_dir`, which contains one `<name>.parquet` per table.

    Jobs write under `workspace` if it is set, otherwise to new directories under the session's shared directory.
    """

    spark: SparkSession
    data_dir: str
    workspace: str | None = None

    def source(self, connection_id: str | None) -> ParquetSource:
        if connection_id not in CONNECTIONS:
            raise ConfigurationError(f"unknown connection {connection_id!r}")
        extracts = {
            table.source_table: Extract(
                changes=self.path(table.feed),
                snapshot=self.path(table.snapshot) if table in POS_TABLES else None,
                schema=f"{table.envelope}, {table.payload}",
            )
            for table in ALL_TABLES
            if table.connection == connection_id
        }
        return ParquetSource(
            self.spark, connection_id, self.path("log_commits"), extracts
        )

    def raw_changes(
        self, table: ChainTable, lsn_range: LogRange = WHOLE_LOG
    ) -> DataFrame:
        return self.source(table.connection).scan(table.source_table, lsn_range)

    def raw_snapshot(self, table: ChainTable) -> DataFrame:
        return self.source(table.connection).scan_snapshot(table.source_table)

    def changes(self, table: ChainTable, lsn_range: LogRange = WHOLE_LOG) -> DataFrame:
        """Return the normalised changes in `lsn_range`, including duplicates."""
        return normalise(self.raw_changes(table, lsn_range))

    def snapshot(self, table: ChainTable) -> DataFrame:
        """Return the snapshot as normalised inserts at LSN zero, including duplicates."""
        return normalise_snapshot(self.raw_snapshot(table))

    def entries(self, table: ChainTable, lsn_range: LogRange = WHOLE_LOG) -> DataFrame:
        """Union the table's snapshot, if any, with the changes in `lsn_range`."""
        changes_df = self.changes(table, lsn_range)
        return (
            self.snapshot(table).unionByName(changes_df)
            if table in POS_TABLES
            else changes_df
        )

    def current(self, table: ChainTable, upto: str | None = None) -> DataFrame:
        """Return the table's rows as of LSN `upto`, defaulting to the latest state."""
        return get_current_rows(self.entries(table, LogRange(upto=upto)), table.keys)

    def feed_end(self, table: ChainTable) -> str:
        return self.source(table.connection).newest_position(table.source_table)

    def commits(self, connection_id: str) -> DataFrame:
        return self.source(connection_id).commits()

    def feeds(
        self,
        tables: Iterable[ChainTable],
        *columns: str,
        spans: Mapping[ChainTable, LogRange] | None = None,
    ) -> DataFrame:
        """Union feeds, selecting `feed`, `connection_id` and `columns`. `row_key` aliases a single-column key.

        LSNs and masks stay binary, which makes grouping and joining about a third faster than with hex.
        """

        def read_feed(table: ChainTable) -> DataFrame:
            changes_df = rename_envelope(
                self.raw_changes(table, spans[table] if spans else WHOLE_LOG)
            )
            select_exprs = [
                f"{table.keys[0]} AS row_key" if name == "row_key" else name
                for name in columns
            ]
            return changes_df.selectExpr(
                f"'{table.connection}' AS connection_id", *select_exprs
            )

        return self.per_feed(tables, read_feed)

    def distinct_feeds(
        self,
        tables: Iterable[ChainTable],
        *columns: str,
        spans: Mapping[ChainTable, LogRange] | None = None,
    ) -> DataFrame:
        """Return deduplicated `feeds` rows, partitioned for grouping by transaction and for `with_commit_time`.

        If a transaction is too large for one task, partition by all columns instead, which only co-locates duplicates.
        """
        df = self.feeds(tables, *columns, spans=spans)
        hot = HotKeys.find(df, TRANSACTION_KEY)
        return (
            repartition_unless_skewed(df, df.columns)
            if hot
            else repartition_unless_skewed(df, TRANSACTION_KEY, hot)
        ).distinct()

    def per_feed(
        self, tables: Iterable[ChainTable], build_df: Callable[[ChainTable], DataFrame]
    ) -> DataFrame:
        return union_labelled({table.feed: build_df(table) for table in tables}, "feed")

    def with_commit_time(
        self, df: DataFrame, how: str = "left", hot: HotKeys | None = None
    ) -> DataFrame:
        """Add commit times to rows from `feeds`, which may come from both connections."""
        commits_df = union_labelled(
            {name: self.source(name).raw_commits() for name in CONNECTIONS},
            "connection_id",
        )
        return with_commit_time(df, commits_df, how, on=TRANSACTION_KEY, hot=hot)

    def export_lines(self) -> DataFrame:
        """Read the dining table change feed as raw lines from landed JSON files."""
        schema = "line_id bigint, file_name string, landed_at timestamp_ntz, line_text string"
        return self.spark.read.schema(schema).parquet(self.path("dinner_table_export"))

    def specs(self) -> list[tuple[TableSpec, str | None]]:
        """Read the sync job's table specs, each paired with its state record."""
        return read_spec_table(self.spark.read.parquet(self.path("table_specs")))

    def folder(self, name: str) -> str:
        return (
            f"{self.workspace}/{name}"
            if self.workspace
            else new_workspace_path(self.spark, name)
        )

    def warehouse(self, *, publish: bool = False) -> Warehouse:
        """Return the job's warehouse. `publish` is off by default so only publishing jobs modify the catalog."""
        return Warehouse(self.spark, self.folder("warehouse"), publish)

    def table_sync(self, table: ChainTable, **options) -> TableSync:
        """Create a `TableSync` that replicates `table` to the warehouse. `options` are passed to `TableSpec`."""
        return TableSync(
            self.source(table.connection), self.warehouse(), table.spec(**options)
        )

    def guarded_replica(self, table: ChainTable) -> LsnGuardedReplica:
        return LsnGuardedReplica(
            self.warehouse().guarded_replica(*table.spec().target), table.keys
        )

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
