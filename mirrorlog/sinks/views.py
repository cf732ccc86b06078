"""Publish a table as a catalog view so that it can be queried with plain SQL, without this library.

The current version's directories are registered as partitions of an external table, and a view over that table
filters out superseded files. Altering the view is atomic, so readers always see a complete version. Spark applies
the view's filters and the query's partition filters before opening any file.
"""

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from mirrorlog.errors import ConfigurationError
from mirrorlog.functions.columns import quote, quote_all
from mirrorlog.sinks.table import WRITE_ID_COL, Table

# The view comment identifies the underlying table and distinguishes our views from other catalog objects.
_COMMENT_PREFIX = "Current rows of "
_VERSION_PROPERTY = "mirrorlog.version"


def is_valid_catalog_name(*parts: str) -> bool:
    return all(re.fullmatch(r"\w+", part, re.ASCII) for part in parts)


@dataclass(frozen=True)
class PublishedView:
    """The session catalog view `dataset.name`, which exposes a table's rows filtered by `condition`."""

    spark: SparkSession
    dataset: str
    name: str
    condition: str = "true"

    def shows(self, table: Table) -> bool:
        return self._comment() == _COMMENT_PREFIX + table.path

    def publish(self, table: Table) -> None:
        """Point the view at the table's current version. Objects created outside this library are never replaced."""
        comment = self._comment()
        view = self._qualified(self.name)
        version_number = str(table.version().number)
        if comment == _COMMENT_PREFIX + table.path:
            if (
                dict(self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(
                    _VERSION_PROPERTY
                )
                == version_number
            ):
                return
            self.spark.sql(f"ALTER VIEW {view} AS {self._query(table)}")
        elif comment is None or comment.startswith(_COMMENT_PREFIX):
            comment = _format_sql_literals([_COMMENT_PREFIX + table.path])
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT {comment} AS {self._query(table)}"
            )
        else:
            raise ConfigurationError(
                f"the catalog already has another object named {view}"
            )
        self.spark.sql(
            f"ALTER VIEW {view} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version_number}')"
        )

    def _query(self, table: Table) -> str:
        """Build the view query, which selects active writes and partitions and excludes superseded files."""
        version = table.version()
        depth = len(table.partition_by) + 1
        partition_dirs = _get_parent_dirs(version.file_sizes)
        write_ids = {
            path.split("/")[0].removeprefix(f"{WRITE_ID_COL}=")
            for path in partition_dirs
        }
        excluded_files = [
            name
            for name in table.files_beside_current()
            if _get_parent_dirs([name]) <= partition_dirs
        ]
        file_path_expr = (
            f"url_decode(substring_index(_metadata.file_path, '/', -{depth + 1}))"
        )
        conditions = [
            self.condition,
            f"{WRITE_ID_COL} IN ({_format_sql_literals(['', *write_ids])})",
            f"substring_index({file_path_expr}, '/', {depth}) IN ({_format_sql_literals(['', *partition_dirs])})",
            f"{file_path_expr} NOT IN ({_format_sql_literals(['', *excluded_files])})",
        ]
        columns = ", ".join(quote_all(version.schema.names))
        return f"SELECT {columns} FROM {self._listing(table)} WHERE {' AND '.join(conditions)}"

    def _listing(self, table: Table) -> str:
        """Sync the partitions of the external table (one per schema) with the last two versions and return its name."""
        version = table.version()
        columns = ", ".join(
            f"{quote(field.name)} {field.dataType.simpleString()}"
            for field in version.schema
        )
        partition_cols = ", ".join(quote_all([WRITE_ID_COL, *table.partition_by]))
        location = _format_sql_literals([table.data_path])
        ddl = f"({columns}, {WRITE_ID_COL} string) USING parquet PARTITIONED BY ({partition_cols}) LOCATION {location}"
        external_table = self._qualified(
            f"{self.name}__files_{hashlib.sha256(ddl.encode()).hexdigest()[:8]}"
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(self.dataset)}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {external_table} {ddl}")
        registered = {
            path
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {external_table}").collect()
        }
        current = _get_parent_dirs(version.file_sizes)
        previous = _get_parent_dirs(table.version(version.number - 1).file_sizes)
        if to_add := current - registered:
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD {' '.join(map(_format_partition_spec, to_add))}"
            )
        # Dropping a partition of an external table does not delete its files.
        if to_drop := registered - current - previous:
            self.spark.sql(
                f"ALTER TABLE {external_table} DROP {', '.join(map(_format_partition_spec, to_drop))}"
            )
        return external_table

    def _comment(self) -> str | None:
        """Return the catalog object's comment, or None if the object does not exist."""
        catalog = self.spark.catalog
        view = self._qualified(self.name)
        return (
            (catalog.getTable(view).description or "")
            if catalog.tableExists(view)
            else None
        )

    def _qualified(self, name: str) -> str:
        return f"{quote(self.dataset)}.{quote(name)}"


def _get_parent_dirs(files: Iterable[str]) -> set[str]:
    return {name.rpartition("/")[0] for name in files}


def _format_partition_spec(folder: str) -> str:
    pairs = (part.split("=") for part in folder.split("/"))
    return (
        "PARTITION ("
        + ", ".join(
            f"{quote(name)} = {_format_sql_literals([unquote(value)])}"
            for name, value in pairs
        )
        + ")"
    )


def _format_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(
        "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'" for value in sorted(values)
    )
