"""Source and target configuration for replicated tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mirrorlog.errors import ConfigurationError


@dataclass(frozen=True)
class TableSpec:
    """Replication settings for one source table and its replica.

    Attributes:
        primary_key: One or more column names, matched case-insensitively.
        active: The table is skipped only if this is False. None counts as active.
        columns: If set, only these columns and the primary key are staged and stored.
        row_filter: Optional SQL predicate on the source row. Rows are inserted into or deleted from the replica
            as updates change whether they match.
        trust_update_mask: Skip updates whose update mask includes none of the replicated columns.
        soft_delete: Keep deleted rows, marked with `is_deleted` and `deleted_at`.
        allow_new_columns: Add new source columns to the replica schema instead of rejecting the batch.
        staged: Write each batch to a staging table first. Can be disabled for a source that is cheap to read twice
            and whose delivered ranges are immutable, such as Parquet files.
        shared_format: If set, the target is the catalog table `target_dataset.target_table`, which may have other
            writers, and batches are staged in `<target_table>_staging`. The target is created in this format if it
            does not exist. 'parquet' uses this library's own table format; any other format must support MERGE.
    """

    connection_id: str | None
    source_table: str | None
    target_dataset: str | None
    target_table: str | None
    primary_key: str | Sequence[str] | None
    active: bool | None = True
    spec_id: int | None = None
    columns: Sequence[str] | None = None
    row_filter: str | None = None
    trust_update_mask: bool = False
    soft_delete: bool = False
    allow_new_columns: bool = False
    staged: bool = True
    shared_format: str | None = None

    @property
    def target(self) -> tuple[str | None, str | None]:
        return self.target_dataset, self.target_table

    @property
    def is_full_copy(self) -> bool:
        return not (
            self.columns
            or self.row_filter
            or self.trust_update_mask
            or self.soft_delete
        )

    def is_due(self, connection_id: str | None = None) -> bool:
        """Return whether this spec is active and matches `connection_id`, if one is given."""
        return self.active is not False and connection_id in (None, self.connection_id)

    def check(self) -> None:
        """Raise `ConfigurationError` if a required field is missing or options conflict."""
        for name in ("connection_id", "source_table", "target_dataset", "target_table"):
            if getattr(self, name) is None:
                raise ConfigurationError(f"the spec has no {name}")
        if self.row_filter and self.trust_update_mask:
            raise ConfigurationError(
                "trust_update_mask could skip an update that changes the row_filter"
            )


def get_target_owner_indices(specs: Sequence[TableSpec]) -> set[int]:
    """Return the index of the first spec for each target, including inactive specs."""
    first_index_by_target: dict[tuple, int] = {}
    for index, spec in enumerate(specs):
        first_index_by_target.setdefault(spec.target, index)
    return set(first_index_by_target.values())


def read_spec_table(config_df: DataFrame) -> list[tuple[TableSpec, str | None]]:
    """Return `(spec, state_json)` pairs from a configuration table, ordered by `spec_id`.

    The rows must be collected to the driver because each spec launches its own Spark jobs.
    """
    return [
        (
            TableSpec(
                row.connection_id,
                row.source_table,
                row.target_dataset,
                row.target_table,
                row.primary_key,
                active=row.active,
                spec_id=row.spec_id,
            ),
            row.state_json,
        )
        for row in sorted(config_df.collect(), key=lambda row: row.spec_id)
    ]
