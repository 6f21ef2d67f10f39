"""The bronze, silver and gold databases and their storage locations."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carestrata.sources.scratch import new_scratch_folder
from carestrata.sources.storage import Location
from carestrata.sources.tables import (
    SnapshotTable,
    Table,
    find_latest_version,
    read_version,
    list_superseded_folders,
)

LAYERS = ("bronze", "silver", "gold")

TableKind = TypeVar("TableKind", bound=Table)


@dataclass(frozen=True)
class Layer:
    """A catalog database with its own storage root."""

    database: str
    root: Location

    def create(self) -> None:
        """Create the database if missing. Raise if its location differs, as it then belongs to another lakehouse."""
        spark = self.root.spark
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(self.database)} LOCATION {self.root.sql}"
        )
        actual = Location(
            spark, unquote(spark.catalog.getDatabase(self.database).locationUri)
        )
        if actual.path != self.root.path:
            raise ValueError(
                f"database {self.database} lies at {actual.path}, not {self.root.path}; use a prefix"
            )

    def declare(
        self, kind: type[TableKind], name: str, schema: StructType, **table_options
    ) -> TableKind:
        """Create the database and table if they don't exist, leaving existing data unchanged."""
        self.create()
        return kind(
            f"{self.database}.{_validate_identifier(name)}",
            self.root / name,
            schema,
            **table_options,
        ).declare()

    def has(self, name: str) -> bool:
        """Return whether a snapshot table with this name has been written."""
        return find_latest_version(self.root / name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a snapshot table, even if it isn't registered in the session's catalog."""
        version = find_latest_version(self.root / name)
        if version is None:
            raise FileNotFoundError(
                f"no table {name} has been written under {self.root.path}"
            )
        return read_version(version)

    def replace(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Replace a snapshot table's contents with `df` and return the written data."""
        return self.declare(
            SnapshotTable, name, df.schema, partition_by=partition_by
        ).replace(df)


@dataclass(frozen=True)
class Lakehouse:
    bronze: Layer
    silver: Layer
    gold: Layer

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        bronze_root: str,
        silver_root: str,
        gold_root: str,
        prefix: str = "",
    ) -> Lakehouse:
        """Build a lakehouse with a separate root per layer. `prefix` is prepended to the database names."""
        roots = zip(LAYERS, (bronze_root, silver_root, gold_root), strict=True)
        return cls(
            *(Layer(prefix + layer, Location(spark, root)) for layer, root in roots)
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str, prefix: str = "") -> Lakehouse:
        """Build a lakehouse in the `bronze`, `silver` and `gold` subfolders of `root`."""
        return cls.at(spark, *(f"{root}/{layer}" for layer in LAYERS), prefix=prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Build an empty lakehouse in shared scratch storage, with names unique to this run."""
        return cls.under(spark, new_scratch_folder(spark).path, prefix=_run_prefix())

    @classmethod
    def scattered(cls, spark: SparkSession) -> Lakehouse:
        """Like `scratch`, but with an independent root for each layer."""
        return cls.at(
            spark,
            *(new_scratch_folder(spark).path for _ in LAYERS),
            prefix=_run_prefix(),
        )

    @property
    def spark(self) -> SparkSession:
        return self.bronze.root.spark

    @property
    def layers(self) -> tuple[Layer, ...]:
        return self.bronze, self.silver, self.gold

    def create(self) -> None:
        for layer in self.layers:
            layer.create()

    def superseded(self) -> list[Location]:
        """List folders no longer referenced by any table, for the storage retention policy to expire."""
        table_roots = (
            layer.root / name
            for layer in (self.silver, self.gold)
            for name in layer.root.names()
        )
        return [
            folder
            for table_root in table_roots
            for folder in list_superseded_folders(table_root)
        ]


def _run_prefix() -> str:
    return f"run_{uuid.uuid4().hex[:12]}_"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a valid database or table name: {name!r}")
    return name
