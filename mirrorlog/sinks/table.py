"""A Parquet table with atomic commits and file-level copy-on-write.

Plain Parquet does not support merges, and overwriting a directory while reading it loses data. Each write
therefore goes to a new directory and is committed by a manifest that lists its files and the older active files:

    <path>/data/__write=000002-1f0c9a2e/sync_date=2024-02-02/part-....parquet
    <path>/versions/000000000002.json

A failed write leaves orphan files but does not change the table. Readers get snapshot isolation.
Concurrent writers are not supported.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from mirrorlog.errors import SchemaMismatchError
from mirrorlog.functions.columns import quote_all
from mirrorlog.operators.frames import match_keys, build_range_filter
from mirrorlog.session import SMALL_TABLE_BYTES, TARGET_FILE_BYTES, create_empty_df
from mirrorlog.sinks.files import Folder, MetadataLog

# Write directories use partition-style names so that Spark can read multiple writes in a single scan.
WRITE_ID_COL = "__write"
# After a shuffle by key, each task writes a file to every partition. Above this partition count, repartition first.
_PARTITION_COUNT_THRESHOLD = 8

# Values must be JSON-serializable.
CommitMetadata = Mapping[str, Any]
# Commit metadata key for the ID of the last applied batch.
BATCH_KEY = "batch"


@dataclass(frozen=True)
class Version:
    """A committed table version. Version 0 means the table does not exist yet.

    `marks` is commit metadata that tracks the writer's progress. It is committed atomically with the data, so a
    retried run or batch can detect that it has already been applied.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    file_sizes: Mapping[str, int] = field(default_factory=dict)
    marks: CommitMetadata = field(default_factory=dict)


class Table:
    """A versioned table at `path`, with each write partitioned by the `partition_by` columns.

    `on_commit` is called with the table after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        on_commit: Callable[["Table"], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._on_commit = on_commit
        self._data = Folder(spark, f"{path}/data")
        self.data_path = self._data.path
        self._versions = MetadataLog(spark, f"{path}/versions")
        self._own_files: set[str] = set()
        # Cache manifests, since they are immutable and can be large.
        self._load_version = lru_cache(maxsize=2)(self._read_version)

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        version_number = (
            self._versions.last_number() if version_number is None else version_number
        )
        return self._load_version(version_number) if version_number else Version()

    def exists(self) -> bool:
        return self._versions.last_number() > 0

    def is_large(self) -> bool:
        """Return whether the table is large enough for a merge to prune files, which reads the input multiple times."""
        return not self._is_small(self.version().file_sizes)

    def mark(self, name: str) -> Any:
        return self.version().marks.get(name)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether `batch_id` matches the last committed batch, which indicates a redelivery."""
        return self.mark(BATCH_KEY) == batch_id

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version as a plain Parquet scan, defaulting to the current version."""
        version = self.version(version_number)
        if not version.number:
            raise FileNotFoundError(f"no table has been committed under {self.path}")
        return self._scan(version.schema, version.file_sizes)

    def difference(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and added between two versions, reading only the files that differ.

        Rows copied unchanged into a new file appear in both results.
        """
        old = self.version(from_version)
        new = self.version(to_version)
        return (
            self._scan(new.schema, old.file_sizes.keys() - new.file_sizes.keys()),
            self._scan(new.schema, new.file_sizes.keys() - old.file_sizes.keys()),
        )

    def written_by(self, version_number: int) -> DataFrame:
        """Return the rows written by the given version's commit."""
        version = self.version(version_number)
        return self._scan(
            version.schema,
            [
                name
                for name in version.file_sizes
                if _parse_version(name) == version_number
            ],
        )

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Create the table, or overwrite its data and schema."""
        base = self.version()
        self._commit(base, base.file_sizes, df, marks)

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append `df`, creating the table if needed. The schemas must match."""
        base = self.version()
        if base.number and df.schema.simpleString() != base.schema.simpleString():
            raise SchemaMismatchError(
                f"cannot add {df.schema.simpleString()} to {base.schema.simpleString()}"
            )
        self._commit(base, (), df, marks)

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        *,
        partition: str | None = None,
        among: Column | None = None,
        sort_by: Sequence[str] | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Rewrite at least the files containing a row that satisfies `among` and matches a key in `source_df`.

        `merge_fn` receives all rows in those files, including unmatched ones, and returns their replacement. If the
        table does not exist yet, it receives an empty DataFrame with the schema of `source_df`. `partition`, given as
        `column=value`, restricts its input to that partition. For large tables, new files are clustered by `sort_by`
        (default: `keys`), so later batches with a narrow key range still affect few files.
        """
        base = self.version()
        affected_files = {
            name: size
            for name, size in base.file_sizes.items()
            if partition in (None, *_parse_partition(name))
        }
        is_large = not self._is_small(affected_files)
        if is_large:
            affected_files = self._files_holding(
                self._open(base.schema, affected_files), source_df, keys, among
            )
        merged_df = merge_fn(
            self._scan(base.schema if base.number else source_df.schema, affected_files)
        )
        if (
            is_large
            or len(set(map(_parse_partition, affected_files)))
            > _PARTITION_COUNT_THRESHOLD
        ):
            sort_cols = quote_all([*self.partition_by, *(sort_by or keys)])
            merged_df = merged_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
        self._commit(base, affected_files, merged_df, marks)

    def compact(self, sort_by: Sequence[str], *, everything: bool = False) -> int:
        """Compact small files, or all files if `everything` is set, and return the number of files replaced.

        New files are clustered by `sort_by`. Clustering by key limits the files affected by a batch of recent keys
        and enables data skipping for lookups.
        """
        base = self.version()
        target_bytes = TARGET_FILE_BYTES.get(self.spark)
        candidates = defaultdict(dict)
        for name, size in base.file_sizes.items():
            if everything or size < target_bytes / 2:
                candidates[_parse_partition(name)][name] = size
        partitions = [
            sizes for sizes in candidates.values() if everything or len(sizes) > 1
        ]
        input_files = [name for sizes in partitions for name in sizes]
        if input_files:
            num_output_files = sum(
                math.ceil(sum(sizes.values()) / target_bytes) for sizes in partitions
            )
            sort_cols = quote_all([*self.partition_by, *sort_by])
            # If each partition fits in one file, split only on partition boundaries to avoid small files.
            range_cols = (
                quote_all(self.partition_by)
                if self.partition_by and num_output_files == len(partitions)
                else sort_cols
            )
            df = self._scan(base.schema, input_files).repartitionByRange(
                num_output_files, *range_cols
            )
            self._commit(base, input_files, df.sortWithinPartitions(*sort_cols), None)
        return len(input_files)

    def superseded_files(self, keep_versions: int = 2) -> list[str]:
        """Return paths of data files not needed by the last `keep_versions` versions or an in-progress write."""
        files = self._superseded(self._list(f"{WRITE_ID_COL}=*"), keep_versions)
        return [f"{self._data.path}/{name}" for name in sorted(files)]

    def announce(self) -> None:
        """Call `on_commit` for the current version. Writers also call this at startup to recover a missed callback."""
        if self._on_commit:
            self._on_commit(self)

    def files_beside_current(self) -> set[str]:
        """Return superseded files from writes that still have active files, as paths relative to `data_path`."""
        active_files = self.version().file_sizes.keys()
        write_dirs = {name.partition("/")[0] for name in active_files}
        return {
            name for write_dir in write_dirs for name in self._list(write_dir)
        } - active_files

    def retire(self, keep_versions: int = 2) -> int:
        """Delete superseded files written by this instance and return the number deleted.

        Files from earlier runs are never deleted here; pass `superseded_files` to a storage cleanup job instead.
        No directory listing is needed, so a streaming query can call this after every micro-batch.
        """
        expired_files = self._superseded(self._own_files, keep_versions)
        for name in expired_files:
            self._data.remove_file(name)
        self._own_files -= expired_files
        return len(expired_files)

    def _read_version(self, version_number: int) -> Version:
        manifest = json.loads(self._versions.read(version_number))
        return Version(
            version_number,
            StructType.fromJson(manifest["schema"]),
            manifest["files"],
            manifest["marks"],
        )

    def _superseded(self, files: Collection[str], keep_versions: int) -> set[str]:
        """Return expired files. Removed files are never re-added, so only the oldest retained version is checked."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        oldest = self.version(max(0, self._versions.last_number() - keep_versions + 1))
        return {
            name for name in files if _parse_version(name) <= oldest.number
        } - oldest.file_sizes.keys()

    def _is_small(self, file_sizes: Mapping[str, int]) -> bool:
        return sum(file_sizes.values()) <= SMALL_TABLE_BYTES.get(self.spark)

    def _list(self, write_dir: str) -> dict[str, int]:
        return self._data.sizes(f"{write_dir}/{'*=*/' * len(self.partition_by)}part-*")

    def _open(self, schema: StructType, files: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add(WRITE_ID_COL, "string")
        )
        paths = [f"{self._data.path}/{name}" for name in sorted(files)]
        return reader.option("basePath", self._data.path).parquet(*paths)

    def _scan(self, schema: StructType, files: Collection[str]) -> DataFrame:
        if not files:
            return create_empty_df(self.spark, schema)
        return self._open(schema, files).selectExpr(*quote_all(schema.names))

    def _files_holding(
        self,
        target_df: DataFrame,
        source_df: DataFrame,
        keys: Sequence[str],
        among: Column | None,
    ) -> set[str]:
        """Return the files with matching keys, scanning the key columns of row groups in the source's key ranges."""
        target_df = target_df.filter(build_range_filter(source_df, keys[0]))
        if among is not None:
            target_df = target_df.filter(among)
        file_keys_df = target_df.selectExpr(
            *quote_all(keys), "_metadata.file_path AS __file"
        )
        matched_df = match_keys(file_keys_df, source_df, keys).select("__file")
        depth = len(self.partition_by) + 2
        return {
            "/".join(unquote(url).split("/")[-depth:])
            for (url,) in matched_df.distinct().collect()
        }

    def _commit(
        self,
        base: Version,
        removed_files: Collection[str],
        df: DataFrame,
        marks: CommitMetadata | None,
    ) -> None:
        write_dir = f"{WRITE_ID_COL}={base.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*self.partition_by).parquet(
            f"{self._data.path}/{write_dir}"
        )
        added_files = self._list(write_dir)
        self._own_files.update(added_files)
        retained_files = {
            name: base.file_sizes[name]
            for name in base.file_sizes.keys() - removed_files
        }
        manifest = {
            "schema": df.schema.toNullable().jsonValue(),
            "marks": {**base.marks, **(marks or {})},
            "files": {**retained_files, **added_files},
        }
        self._versions.add(base.number + 1, json.dumps(manifest))
        self.announce()


def _parse_partition(name: str) -> tuple[str, ...]:
    return tuple(name.split("/")[1:-1])


def _parse_version(name: str) -> int:
    return int(name.removeprefix(f"{WRITE_ID_COL}=").partition("-")[0])
