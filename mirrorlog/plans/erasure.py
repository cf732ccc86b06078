"""Apply data subject erasure requests to stored data and all future batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, lit, sha2, when

from mirrorlog.functions.columns import quote
from mirrorlog.operators.skew import HotKeys, salted_join
from mirrorlog.sinks.table import Table

IS_ERASED = "is_erased"


@dataclass(frozen=True)
class Erasure:
    """Sets `columns` to null in every row whose `subject` has an erasure request, and flags the row `is_erased`.

    `requests` stores hashes of the subject identifiers, not the raw values. Pass every batch through `scrub` before
    writing it, so that neither a later change nor a replay restores the erased values.
    """

    requests: Table
    subject: str
    columns: Sequence[str]

    def request(self, subjects: DataFrame) -> None:
        """Record an erasure request for each subject in `subjects`, ignoring null and empty identifiers."""
        digests = (
            subjects.filter(length(quote(self.subject)) > 0)
            .select(self._digest().alias("__digest"))
            .distinct()
        )
        self.requests.append(
            digests.join(self.requests.read(), "__digest", "left_anti")
            if self.requests.exists()
            else digests
        )

    def scrub(self, df: DataFrame) -> DataFrame:
        """Apply all recorded erasure requests to `df` so that it is safe to store. This is idempotent."""
        already_erased = col(IS_ERASED) if IS_ERASED in df.columns else lit(False)
        if not self.requests.exists():
            return df.withColumn(IS_ERASED, already_erased)
        is_retained = isnull("__requested")
        scrubbed_cols = {
            name: when(is_retained, col(quote(name)))
            for name in self.columns
            if name in df.columns
        }
        scrubbed = self._joined(df, "left").withColumns(
            {**scrubbed_cols, IS_ERASED: already_erased | ~is_retained}
        )
        return scrubbed.drop("__requested")

    def erase(self, table: Table, keys: Sequence[str]) -> list[str]:
        """Rewrite files that contain requested subjects in a table of scrubbed rows, and delete superseded files.

        Returns the superseded files written by earlier runs. Erasure is complete only once storage clean-up has
        removed those too.
        """
        table.merge(self._joined(table.read(), "left_semi"), keys, self.scrub)
        table.retire(keep_versions=1)
        return table.superseded_files(keep_versions=1)

    def _digest(self) -> Column:
        return sha2(col(quote(self.subject)).cast("string"), 256)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn("__digest", self._digest())
        requests = self.requests.read().withColumn("__requested", lit(True))
        # Most rows may have a null subject, which makes null a hot key.
        return salted_join(
            hashed, requests, ["__digest"], HotKeys.find(hashed, ["__digest"]), how
        ).drop("__digest")
