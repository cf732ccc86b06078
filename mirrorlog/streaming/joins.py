"""Join two change streams by transaction, regardless of arrival order or delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from mirrorlog.functions.columns import quote_all
from mirrorlog.functions.envelope import (
    LOG_ORDER,
    LSN,
    OPERATION,
    SEQVAL,
    payload_columns,
)
from mirrorlog.operators.frames import filter_not_null
from mirrorlog.operators.skew import HotKeys, salted_join
from mirrorlog.sinks.table import BATCH_KEY, Table
from mirrorlog.streaming.journal import ChangeJournal


class TransactionJoinSink:
    """Joins left and right changes on LSN and `keys`, appending each match exactly once.

    Output rows contain the LSN, the join keys, and `left` and `right` structs with each side's remaining columns.
    A match is written in the batch where its second side arrives. Run the sink on the stream returned by `combine`.
    """

    def __init__(self, table: Table, journal: Table, keys: Sequence[str]) -> None:
        self.table = table
        self._journal = ChangeJournal(journal, identity=["side", *LOG_ORDER])
        self._keys = list(keys)

    def combine(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return self._tagged(left_df, "left").unionByName(
            self._tagged(right_df, "right"), allowMissingColumns=True
        )

    def __call__(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.table.has_batch(batch_id):
            return
        new_df = self._journal.admit(batch_df, batch_id)
        existing_df = self._journal.admitted_earlier()
        joined_df = self._pairs(new_df, existing_df.unionByName(new_df)).unionByName(
            self._pairs(existing_df, new_df)
        )
        self.table.append(joined_df, {BATCH_KEY: batch_id})

    def _tagged(self, changes: DataFrame, side: str) -> DataFrame:
        payload = struct(
            *quote_all(
                name for name in payload_columns(changes) if name not in self._keys
            )
        )
        return filter_not_null(changes, self._keys).select(
            lit(side).alias("side"),
            *LOG_ORDER,
            *quote_all(self._keys),
            payload.alias(side),
        )

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        def select_side(df: DataFrame, side: str) -> DataFrame:
            change = struct(SEQVAL, OPERATION, f"{side}.*").alias(side)
            return df.filter(col("side") == side).select(
                LSN, *quote_all(self._keys), change
            )

        left_side = select_side(left_df, "left")
        join_keys = [LSN, *self._keys]
        return salted_join(
            left_side,
            select_side(right_df, "right"),
            join_keys,
            HotKeys.find(left_side, join_keys),
        )
