"""Read snapshots, change feeds and the commit log from Parquet extracts."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.envelope import (
    COMMIT_TIME,
    ENVELOPE,
    LSN,
    STORED_PREFIX,
    source_name,
)
from mirrorlog.functions.positions import WHOLE_LOG, ZERO_POSITION, LogRange, to_hex
from mirrorlog.operators.drift import union_with_schema_drift
from mirrorlog.session import create_empty_df, map_concurrently
from mirrorlog.sources.jdbc import capture_instance

# Struct column that identifies each streamed change's source file by its feed `folder` and file `url`.
FEED_FILE = "__file"

# Extracts use the column prefix `raw_` in place of the source's `__$`.
_SOURCE_NAMES = {
    "raw_" + name.removeprefix(STORED_PREFIX): source_name(name) for name in ENVELOPE
}
_COMMIT_LOG_SCHEMA = "start_lsn binary, connection_id string, tran_begin_time timestamp_ntz, tran_end_time timestamp_ntz"


def append_to_feed(raw_changes_df: DataFrame, feed_dir: str) -> None:
    """Append raw changes from any source to the Parquet feed in `feed_dir`."""
    extract_names = {source: extract for extract, source in _SOURCE_NAMES.items()}
    raw_changes_df.withColumnsRenamed(extract_names).write.mode("append").parquet(
        feed_dir
    )


def read_feed_files(files_df: DataFrame) -> DataFrame | None:
    """Read each file in the `FEED_FILE` column in full, using its own schema. Return None if there are no files.

    A single fixed-schema scan would drop columns added in newer files and read missing columns as null.
    """
    spark = files_df.sparkSession
    files = sorted(files_df.select(f"{FEED_FILE}.*").distinct().collect())
    if not files:
        return None
    paths, paths_by_schema, reader = (
        [unquote(file.url) for file in files],
        defaultdict(list),
        spark.read,
    )
    for path, schema in zip(paths, _read_footer_schemas(spark, paths), strict=True):
        paths_by_schema[schema].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", path))
    # Set basePath so that Spark discovers partition columns from `column=value` subdirectories.
    if re.search(
        f"/{re.escape(PurePosixPath(files[0].folder).name)}/[^/]+=[^/]*/", paths[0]
    ):
        reader = reader.option("basePath", files[0].folder)
    return union_with_schema_drift(
        [
            reader.parquet(*group).withColumnsRenamed(_SOURCE_NAMES)
            for group in paths_by_schema.values()
        ]
    )


def _read_footer_schemas(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the schema string from each file's Parquet footer."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    converter = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    metadata_filter = converter.SKIP_ROW_GROUPS

    def read_schema(path: str) -> str:
        return (
            reader.readFooter(hadoop_conf, path_class(path), metadata_filter)
            .getFileMetaData()
            .getSchema()
            .toString()
        )

    return map_concurrently(spark, read_schema, paths, workers=32)


@dataclass(frozen=True)
class Extract:
    """File locations for one source table. Omitting `snapshot` means the table was empty when its feed began.

    Set `snapshot_position` unless the snapshot is extracted right before the first run; otherwise that run treats
    the intervening changes as already loaded. Reloads always require it. `schema` is the feed's initial schema;
    declaring it avoids a schema inference job. Either way, each batch uses the schema of its own files.
    """

    changes: str
    snapshot: str | None = None
    snapshot_position: str | None = None
    schema: str | None = None


@dataclass(frozen=True)
class ParquetSource:
    """A `ChangeSource` backed by Parquet files. Multiple connections may share one `commit_log`.

    `capture_instances` is an optional path to retention metadata (`connection_id`, `capture_instance`, `min_lsn`).
    """

    is_live: ClassVar[bool] = False

    spark: SparkSession
    connection_id: str
    commit_log: str
    tables: Mapping[str, Extract]
    capture_instances: str | None = None

    def columns(self, table: str) -> list[str]:
        return self._payload(table).names

    def snapshot(self, table: str, keys: Sequence[str] = ()) -> DataFrame:
        snapshot_path = self._extract(table).snapshot
        return (
            self.spark.read.parquet(snapshot_path)
            if snapshot_path
            else self.scan_snapshot(table)
        )

    def scan_snapshot(self, table: str) -> DataFrame:
        """Scan the snapshot with the declared schema, for analytics. Unlike `snapshot`, this opens files lazily."""
        extract = self._extract(table)
        if extract.snapshot is None:
            return create_empty_df(self.spark, self._payload(table))
        reader = (
            self.spark.read.schema(self._payload(table))
            if extract.schema
            else self.spark.read
        )
        return reader.parquet(extract.snapshot)

    def snapshot_position(self, table: str) -> str | None:
        extract = self._extract(table)
        return extract.snapshot_position if extract.snapshot else ZERO_POSITION

    def changes(self, table: str, lsn_range: LogRange = WHOLE_LOG) -> DataFrame:
        scan_df = self.scan(table, lsn_range)
        changes_df = read_feed_files(
            scan_df.select(self._feed_file(table).alias(FEED_FILE))
        )
        return (
            scan_df.limit(0)
            if changes_df is None
            else changes_df.filter(lsn_range.holds(col(source_name(LSN))))
        )

    def scan(self, table: str, lsn_range: LogRange = WHOLE_LOG) -> DataFrame:
        """Scan changes in `lsn_range` with a fixed schema, for analytics. Unlike `changes`, this opens files lazily."""
        return self._feed(table).filter(lsn_range.holds(col(source_name(LSN))))

    def stream_changes(self, table: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream raw changes with a `FEED_FILE` column, reading about `batch_bytes` of files per micro-batch."""
        reader = self.spark.readStream.schema(self._schema(table))
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        stream_df = reader.parquet(self._extract(table).changes)
        return stream_df.withColumn(
            FEED_FILE, self._feed_file(table)
        ).withColumnsRenamed(_SOURCE_NAMES)

    def commits(self, lsn_range: LogRange = WHOLE_LOG) -> DataFrame:
        return self.raw_commits(lsn_range).withColumn(LSN, to_hex(LSN))

    def raw_commits(self, lsn_range: LogRange = WHOLE_LOG) -> DataFrame:
        """Return the same rows as `commits`, with the LSN as binary instead of hex."""
        commits_df = self._log().filter(lsn_range.holds(col("start_lsn")))
        return commits_df.select("start_lsn", "tran_begin_time", "tran_end_time").toDF(
            LSN, "begin_time", COMMIT_TIME
        )

    def log_start(self) -> str | None:
        """Return the minimum LSN in the commit log, or None if the log is empty."""
        return _get_first_lsn(self._log(), "start_lsn", ascending=True)

    def log_end(self) -> str:
        return (
            _get_first_lsn(self._log(), "start_lsn", ascending=False) or ZERO_POSITION
        )

    def oldest_position(self, table: str) -> str | None:
        return _get_first_lsn(self._feed(table), source_name(LSN), ascending=True)

    def newest_position(self, table: str) -> str:
        """Return the feed's maximum LSN, which may be ahead of the commit log, or the zero LSN if the feed is empty."""
        return (
            _get_first_lsn(self._feed(table), source_name(LSN), ascending=False)
            or ZERO_POSITION
        )

    def retention_floor(self, table: str) -> str | None:
        """Return the minimum retained LSN from `capture_instances`, or None if unavailable.

        It cannot be inferred from the feed: a late first LSN may only mean that the table had no earlier changes.
        """
        if self.capture_instances is None:
            return None
        instance_filter = (col("connection_id") == self.connection_id) & (
            col("capture_instance") == capture_instance(table)
        )
        retention_df = self.spark.read.parquet(self.capture_instances).filter(
            instance_filter & isnotnull("min_lsn")
        )
        return _get_first_lsn(retention_df, "min_lsn", ascending=False)

    def _extract(self, table: str) -> Extract:
        if table not in self.tables:
            raise ConfigurationError(
                f"connection {self.connection_id!r} has no table {table!r}"
            )
        return self.tables[table]

    def _schema(self, table: str) -> StructType:
        extract = self._extract(table)
        return (
            StructType.fromDDL(extract.schema)
            if extract.schema
            else self.spark.read.parquet(extract.changes).schema
        )

    def _payload(self, table: str) -> StructType:
        envelope = {*_SOURCE_NAMES, *_SOURCE_NAMES.values()}
        return StructType(
            [field for field in self._schema(table) if field.name not in envelope]
        )

    def _feed(self, table: str) -> DataFrame:
        extract = self._extract(table)
        reader = (
            self.spark.read.schema(extract.schema)
            if extract.schema
            else self.spark.read
        )
        return reader.parquet(extract.changes).withColumnsRenamed(_SOURCE_NAMES)

    def _feed_file(self, table: str) -> Column:
        return struct(
            lit(self._extract(table).changes).alias("folder"),
            col("_metadata.file_path").alias("url"),
        )

    def _log(self) -> DataFrame:
        log_df = self.spark.read.schema(_COMMIT_LOG_SCHEMA).parquet(self.commit_log)
        return log_df.filter(col("connection_id") == self.connection_id)


def _get_first_lsn(df: DataFrame, column: str, *, ascending: bool) -> str | None:
    # A top-1 query runs in a single stage, whereas min or max on a binary column requires a shuffle.
    row = df.select(column).orderBy(column, ascending=ascending).first()
    return row[0].hex() if row else None
