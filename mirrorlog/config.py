"""Deployment configuration: warehouse, connections and tables. See `examples/tables.yaml`.

`${NAME}` in the warehouse or connection settings expands to an environment variable, which keeps credentials out
of the file. A connection's variables are resolved when it is opened, so a job needs only those for its connections.
"""

import json
import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from mirrorlog.errors import ConfigurationError
from mirrorlog.plans.specs import TableSpec
from mirrorlog.sinks.warehouse import Warehouse
from mirrorlog.sources.base import ChangeSource
from mirrorlog.sources.jdbc import JdbcSource
from mirrorlog.sources.parquet import Extract, ParquetSource

try:
    import yaml
except ImportError:
    yaml = None

# An entry missing one of these fields fails when its table is synced, without stopping the other tables.
_REQUIRED = dict.fromkeys(
    ["connection_id", "source_table", "target_dataset", "target_table", "primary_key"]
)


@dataclass(frozen=True)
class Deployment:
    warehouse: str
    specs: Sequence[TableSpec]
    connections: Mapping[str, Mapping[str, Any]] = field(repr=False)
    publish: bool = True

    @classmethod
    def load(cls, path: str) -> "Deployment":
        """Load the configuration from YAML, or from JSON if `path` ends in `.json`."""
        if yaml is None and not path.endswith(".json"):
            raise ConfigurationError(
                "reading YAML needs the package PyYAML; a JSON file works without it"
            )
        text = Path(path).read_text()
        config = json.loads(text) if path.endswith(".json") else yaml.safe_load(text)
        try:
            return cls(
                warehouse=_expand_env_vars(config["warehouse"]),
                specs=[
                    TableSpec(**{**_REQUIRED, "spec_id": spec_id, **entry})
                    for spec_id, entry in enumerate(config["tables"], 1)
                ],
                connections=config["connections"],
                publish=config.get("publish", True),
            )
        except (KeyError, TypeError) as error:
            raise ConfigurationError(
                f"{path} has a missing or unknown setting: {error}"
            ) from error

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.warehouse, self.publish)

    def connect(self, spark: SparkSession, connection_id: str | None) -> ChangeSource:
        if connection_id not in self.connections:
            raise ConfigurationError(f"unknown connection {connection_id!r}")
        settings = _expand_env_vars(self.connections[connection_id])
        match settings.pop("type", None):
            case "jdbc":
                return JdbcSource(spark, **settings)
            case "parquet":
                extracts = {
                    name: Extract(**options)
                    for name, options in settings["tables"].items()
                }
                capture_instances = settings.get("capture_instances")
                return ParquetSource(
                    spark,
                    connection_id,
                    settings["commit_log"],
                    extracts,
                    capture_instances,
                )
            case other:
                raise ConfigurationError(
                    f"connection {connection_id!r} has type {other!r}, not jdbc or parquet"
                )


def _resolve_env_var(placeholder: re.Match) -> str:
    if placeholder[1] not in os.environ:
        raise ConfigurationError(
            f"the environment variable {placeholder[1]} is not set"
        )
    return os.environ[placeholder[1]]


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )
