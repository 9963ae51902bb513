"""Warehouse layout: one root directory for the silver table, load metadata and gold tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from larder.errors import MissingLocationError
from larder.runtime import run_concurrently
from larder.schema import (
    AUDIT_SCHEMA,
    DELIVERY_SCHEMA,
    GOLD_SCHEMAS,
    KEY,
    LINEAGE,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
)
from larder.sources.folders import Folder, VersionedFolder
from larder.sources.versioned import KeyedTable, VersionedTable

log = logging.getLogger(__name__)

SILVER = "silver_recalls"
QUARANTINE = "quarantine"


class Warehouse:
    """The tables that the jobs maintain under ``root``.

    If ``database`` is set, jobs register the current silver and gold tables in the catalog, where
    other applications that share the metastore can query them by name.
    """

    def __init__(
        self, spark: SparkSession, root: str | None, database: str | None = None
    ):
        if not root:
            raise MissingLocationError(
                "No warehouse is set: give the folder for the tables."
            )
        self.spark = spark
        self.root = root
        self.database = database
        self.silver = KeyedTable(spark, f"{root}/{SILVER}", SILVER_SCHEMA, [KEY])
        self.quarantine = KeyedTable(
            spark, f"{root}/{QUARANTINE}", QUARANTINE_SCHEMA, LINEAGE
        )
        # Lineage: the source record version of each silver row.
        self.copies_in_force = KeyedTable(
            spark, f"{root}/copies_in_force", DELIVERY_SCHEMA, [KEY]
        )
        self.withdrawn_batches = VersionedTable(
            spark, f"{root}/withdrawn_batches", "batch_key string"
        )
        self.audit_history = VersionedTable(
            spark, f"{root}/audit_history", AUDIT_SCHEMA
        )
        # High-water mark: the last bronze receipt up to which all landed batches are loaded.
        self.progress = VersionedFolder(spark, f"{root}/progress")
        self._releases = VersionedFolder(spark, f"{root}/gold")

    def stored_silver(self) -> DataFrame:
        """Read the silver table or raise, for jobs that must not treat a missing table as empty."""
        if not self.silver.exists():
            raise MissingLocationError(
                f"There is no {SILVER} in {self.root}: run a load first."
            )
        return self.silver.read()

    def name_silver(self) -> None:
        """Point the silver table's temp view and catalog view at its current version."""
        self.silver.read().createOrReplaceTempView(SILVER)
        self._enter_in_catalog({SILVER: self.silver.paths()})

    def replace_gold(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish the gold tables as one release, so readers never mix old and new versions."""
        release = self._releases.next_version()
        write_tasks = [
            partial(df.write.parquet, f"{self._releases.path}/{release}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)
        self._releases.publish(release=release)
        self._enter_in_catalog(
            {name: [path] for name, path in self._gold_paths().items()}
        )

    def gold(self) -> dict[str, DataFrame]:
        """Return the latest gold tables by name, or an empty dict before the first release."""
        return {
            name: self.spark.read.schema(GOLD_SCHEMAS[name]).parquet(path)
            for name, path in self._gold_paths().items()
        }

    def register_views(self) -> None:
        """Register the current silver, quarantine and gold tables as temp views."""
        tables = {
            SILVER: self.silver.read(),
            QUARANTINE: self.quarantine.read(),
            **self.gold(),
        }
        for name, df in tables.items():
            df.createOrReplaceTempView(name)

    def obsolete(self) -> list[str]:
        """Return the superseded version and release paths that a retention policy may expire."""
        old_releases = self._releases.paths_other_than(
            self._releases.current().values()
        )
        tables = [
            value for value in vars(self).values() if isinstance(value, VersionedTable)
        ]
        return [path for table in tables for path in table.obsolete()] + old_releases

    def _gold_paths(self) -> dict[str, str]:
        if release := self._releases.current().get("release"):
            return {
                name: f"{self._releases.path}/{release}/{name}" for name in GOLD_SCHEMAS
            }
        return {}

    def _enter_in_catalog(self, table_paths: Mapping[str, Sequence[str]]) -> None:
        if not self.database:
            return
        if not self.spark.catalog.databaseExists(quote_identifier(self.database)):
            if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
                log.info(
                    "There is no metastore, so %s ends with the application",
                    self.database,
                )
            location = Folder(self.spark, f"{self.root}/catalog").path
            self.spark.sql(
                f"CREATE DATABASE {quote_identifier(self.database)} LOCATION {{at}}",
                at=location,
            )
        for name, paths in table_paths.items():
            view = f"{quote_identifier(self.database)}.{name}"
            path_glob = quote_identifier(_to_glob_pattern(paths))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS TABLE parquet.{path_glob}"
            )


def quote_identifier(identifier: str) -> str:
    """Quote a Spark SQL identifier, escaping any backticks in it."""
    return "`" + identifier.replace("`", "``") + "`"


def _to_glob_pattern(paths: Sequence[str]) -> str:
    if len(paths) == 1:
        return paths[0]
    parent = commonprefix(paths).rpartition("/")[0]
    return f"{parent}/{{{','.join(path[len(parent) + 1 :] for path in paths)}}}"
