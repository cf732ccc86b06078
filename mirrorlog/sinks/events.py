"""Publish change events as JSON Lines for consumers outside the warehouse."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from mirrorlog.functions.envelope import COMMIT_DAY
from mirrorlog.functions.positions import require_position
from mirrorlog.sinks.files import Folder

UNKNOWN_DAY = "unknown"

_DELIVERY_PARTITION = "delivery"
# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class EventFolder:
    """An event directory partitioned by delivery (named after its end LSN) and then by commit day.

    A delivery is committed once its `_SUCCESS` marker exists. The marker atomically publishes the events and saves
    the LSN, so no range is delivered twice. Consumers should skip deliveries without the marker.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def published_upto(self) -> str | None:
        return max(
            (
                name.removeprefix(f"{_DELIVERY_PARTITION}=").partition("-")[0]
                for name in self._deliveries()
            ),
            default=None,
        )

    def publish(self, events: DataFrame, end_lsn: str) -> None:
        """Write the events between the previous delivery and `end_lsn`, one JSON line per event."""
        path = f"{self._folder.path}/{_DELIVERY_PARTITION}={require_position(end_lsn)}-{uuid.uuid4().hex[:8]}"
        output_df = events.withColumn(
            COMMIT_DAY, coalesce(col(COMMIT_DAY).cast("string"), lit(UNKNOWN_DAY))
        )
        # Rebalance so that a low-volume day gets one file and a high-volume day is split across many tasks.
        writer = (
            output_df.hint("rebalance", COMMIT_DAY)
            .write.options(**_JSON_OPTIONS)
            .partitionBy(COMMIT_DAY)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).json(
            path
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the events of all committed deliveries using `schema`. The commit day is returned as a string."""
        read_schema = StructType(
            [field for field in schema if field.name != COMMIT_DAY]
        ).add(COMMIT_DAY, "string")
        reader = self._spark.read.options(
            **_JSON_OPTIONS, basePath=self._folder.path
        ).schema(read_schema)
        return reader.json(
            [f"{self._folder.path}/{name}" for name in self._deliveries()]
        ).drop(_DELIVERY_PARTITION)

    def _deliveries(self) -> list[str]:
        return [
            name.partition("/")[0]
            for name in self._folder.sizes(f"{_DELIVERY_PARTITION}=*/_SUCCESS")
        ]
