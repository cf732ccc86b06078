"""Persist the last synced log sequence number (LSN) for each table."""

import json
import logging

from pyspark.sql import SparkSession

from mirrorlog.functions.positions import parse_position, require_position
from mirrorlog.sinks.files import MetadataLog

logger = logging.getLogger(__name__)

_RELOADING_STATE = '{"reloading": true}'


def parse_state_lsn(state_json: str | None) -> str | None:
    """Parse the LSN from a `{"last_lsn": "<hex>"}` state record. Return None if it is missing or malformed."""
    try:
        record = json.loads(state_json or "")
    except ValueError:
        return None
    return parse_position(record.get("last_lsn")) if isinstance(record, dict) else None


class SyncStateStore:
    """Sync state for one table. Each save appends a record, so a failed save leaves the previous state in effect."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._records = MetadataLog(spark, path)

    def load(self) -> str | None:
        """Return the saved LSN, or log a warning and return None if the record is missing or malformed.

        A storage outage raises an error instead of counting as missing state, so it never triggers a full replay.
        """
        version = self._records.last_number()
        lsn = parse_state_lsn(self._records.read(version)) if version else None
        if lsn is None:
            logger.warning("no readable position under %s", self.path)
        return lsn

    def save(self, lsn: str) -> None:
        self.adopt(json.dumps({"last_lsn": require_position(lsn)}))

    def clear(self) -> None:
        """Clear the saved LSN, if there is one."""
        if self._records.last_number():
            self.adopt("{}")

    def begin_reload(self) -> None:
        """Clear the saved LSN and mark a reload as in progress. Only a reload may save the next LSN."""
        self.adopt(_RELOADING_STATE)

    def is_reloading(self) -> bool:
        version = self._records.last_number()
        return bool(version) and self._records.read(version) == _RELOADING_STATE

    def adopt(self, state_json: str) -> None:
        """Append a state record verbatim, such as one migrated from a previous deployment."""
        self._records.add(self._records.last_number() + 1, state_json)
