"""Store tables as immutable, versioned Parquet files so that writes never disturb readers.

Each write creates a numbered version directory under the table's path and commits by adding a
manifest of all directories that now make up the table:

    users/00000007/                      an unpartitioned table
    raw_deals/00000001/part=2025-03/     a partition unchanged by later writes
    raw_deals/00000009/part=ongoing/
    raw_deals/00000009/_FOLDERS          the manifest listing the two directories above

The listed directories contain each row exactly once, so any Parquet reader can read them. Partial
writes are never visible, and a DataFrame is a snapshot of the table at the time it was read. Each
table supports only one writer at a time.
"""

import os
from collections import Counter
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.errors import MissingSettingError
from funnelhouse.folders import HadoopPath, OwnedFolder
from funnelhouse.operators import merge
from funnelhouse.session import configure
from funnelhouse.sources import tables
from funnelhouse.sources.tables import Store, Table

_MANIFEST_NAME = "_FOLDERS"
_VERSION_GLOB = "[0-9]" * 8
# The partition value used for unpartitioned tables.
_UNPARTITIONED = ""

# Only tables that hold history are seeded. The others are rebuilt on every run.
_SEEDED_TABLE_NAMES = {
    table.name for table in tables.RAW_TABLES if table != tables.RAW_DEAL_PRODUCTS
} | {
    tables.DEALS.name,
    tables.DEAL_PRODUCTS.name,
    tables.SYNC_LOG.name,
}


def _get_partition_value(folder: str) -> str:
    return folder.partition("/part=")[2]


class Warehouse:
    """A collection of versioned tables under one root directory.

    `seed` provides the initial contents of tables that have not been written yet. Without a seed,
    they start empty.
    """

    def __init__(self, spark: SparkSession, path: str, seed: Store | None = None):
        if not path:
            raise MissingSettingError("the warehouse folder is not set")
        self.spark = configure(spark)
        self.path = os.fspath(path).rstrip("/")
        self._seed = seed
        self._own_folders: dict[tuple[str, str], OwnedFolder] = {}

    def is_written(self, table: Table) -> bool:
        return bool(self._listed(table.name))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to `partitions`. Seed data is not pruned."""
        if not (manifest := self._listed(table.name)):
            return self._starting_rows(table)
        folders = [
            folder
            for folder in manifest
            if partitions is None or _get_partition_value(folder) in partitions
        ]
        if not folders:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(
            *self._paths(table.name, folders)
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, even if `df` is empty."""
        self._write(table.name, table.conform(df), table.part)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.rewrite(
            table, (), lambda existing: existing.unionByName(table.conform(df))
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by key. `df` is evaluated several times, so it should be materialized."""
        partitions = self.parts_touched_by(table, df)
        self.rewrite(
            table, partitions, lambda existing: merge.upsert(existing, df, table.key)
        )

    def insert_absent(self, table: Table, df: DataFrame) -> None:
        """Insert only rows whose key does not exist yet. This is idempotent."""
        self.append(table, merge.filter_new_rows(self.read(table), df, table.key))

    def rewrite(
        self,
        table: Table,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying `transform`. Other partitions are not copied."""
        retained_folders = [
            folder
            for folder in self._listed(table.name)
            if _get_partition_value(folder) not in partitions
        ]
        self._write(
            table.name,
            table.conform(transform(self.read(table, partitions))),
            table.part,
            retained_folders,
        )

    def parts_touched_by(self, table: Table, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` map to or that currently hold their keys."""
        if table.part is None or not self.is_written(table):
            return {_UNPARTITIONED}
        matched_rows = merge.filter_affected_rows(df, self.read(table), table.key)
        partitions = matched_rows.selectExpr(table.part).union(
            df.selectExpr(table.part)
        )
        return {partition for (partition,) in partitions.distinct().collect()}

    def compact(self, table: Table) -> None:
        """Compact each partition fragmented by appends into a single directory."""
        folder_counts = Counter(map(_get_partition_value, self._listed(table.name)))
        if partitions := {
            partition for partition, count in folder_counts.items() if count > 1
        }:
            self.rewrite(table, partitions, lambda df: df)

    def publish(self, name: str, df: DataFrame) -> None:
        """Overwrite the named table with `df` without enforcing a schema."""
        self._write(name, df)

    def read_published(self, name: str) -> DataFrame:
        """Read an existing table, inferring the schema from its files."""
        return self.spark.read.parquet(*self.current_folders(name))

    def point_view_at(self, name: str, df: DataFrame) -> None:
        """Register `df`, the contents of a written table, as a SQL view under the table's name.

        This runs after every write and creates a session-scoped temporary view. If
        `spark.funnelhouse.viewDatabase` is set, it also creates a catalog view in that database
        for other sessions.
        """
        df.createOrReplaceTempView(name)
        if database := self.spark.conf.get("spark.funnelhouse.viewDatabase", None):
            folder_glob = "{" + ",".join(self._listed(name)) + "}"
            relation = f"parquet.`{self._location(name).absolute()}/{folder_glob}`"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.`{name}` AS SELECT * FROM {relation}"
            )

    def unwritten(self, candidates: Iterable[Table]) -> list[Table]:
        return [table for table in candidates if not self.is_written(table)]

    def table_names(self) -> list[str]:
        names = HadoopPath(self.spark, self.path).names_descending("[a-zA-Z]*")
        return sorted(name for name in names if self._listed(name))

    def current_folders(self, name: str) -> list[str]:
        """Return the directories in the table's current snapshot."""
        return self._paths(name, self._listed(name))

    def superseded_folders(self, name: str) -> list[str]:
        """Return directories used only by older snapshots, for a retention policy to expire."""
        location = self._location(name)
        latest_version = self._newest_write(location)
        manifest = set(self._listed_by(location, latest_version))
        active_versions = {folder.partition("/")[0] for folder in manifest}
        superseded = []
        for version in (
            version
            for version in location.names_descending(_VERSION_GLOB)
            if version < latest_version
        ):
            if version in active_versions:
                partitions = self._location(f"{name}/{version}").names_descending(
                    "part=*"
                )
                superseded += {
                    f"{version}/{partition}" for partition in partitions
                } - manifest
            else:
                superseded.append(version)
        return self._paths(name, sorted(superseded))

    def free_superseded(self) -> None:
        """Delete superseded directories written by this instance. Their readers must have finished.

        Directories written by earlier processes are only listed, never deleted.
        """
        for name in {name for name, _ in self._own_folders}:
            for path in self.superseded_folders(name):
                version, _, partition = path.removeprefix(
                    f"{self.path}/{name}/"
                ).partition("/")
                if owned_folder := self._own_folders.get((name, version)):
                    owned_folder.remove(partition)
                    if not partition:
                        del self._own_folders[name, version]

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.path}/_checkpoints/{stream_name}"

    def _starting_rows(self, table: Table) -> DataFrame:
        if self._seed is None or table.name not in _SEEDED_TABLE_NAMES:
            return table.empty(self.spark)
        seed_df = self._seed.read(table)
        # Deduplicate the bridge table: it is append-only, so duplicate pairs would never be removed.
        return seed_df.distinct() if table == tables.DEAL_PRODUCTS else seed_df

    def _location(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def _paths(self, name: str, folders: Iterable[str]) -> list[str]:
        return [f"{self.path}/{name}/{folder}" for folder in folders]

    @staticmethod
    def _newest_write(location: HadoopPath) -> str:
        versions = location.names_descending(_VERSION_GLOB)
        return next(
            (
                version
                for version in versions
                if location.holds(f"{version}/{_MANIFEST_NAME}")
            ),
            "",
        )

    @staticmethod
    def _listed_by(location: HadoopPath, version: str) -> list[str]:
        return (
            location.read_text(f"{version}/{_MANIFEST_NAME}").splitlines()
            if version
            else []
        )

    def _listed(self, name: str) -> list[str]:
        location = self._location(name)
        return self._listed_by(location, self._newest_write(location))

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_expr: str | None = None,
        retained_folders: Collection[str] = (),
    ) -> None:
        version = f"{int(next(self._location(name).names_descending(_VERSION_GLOB), '0')) + 1:08d}"
        folder = self._own_folders[name, version] = OwnedFolder(
            self.spark, f"{self.path}/{name}/{version}"
        )
        if partition_expr is None:
            df.write.parquet(folder.path, mode="append")
            manifest = [*retained_folders, version]
        else:
            df.withColumn("part", F.expr(partition_expr)).write.parquet(
                folder.path, "append", ["part"]
            )
            manifest = [
                *retained_folders,
                *(
                    f"{version}/{partition}"
                    for partition in folder.names_descending("part=*")
                ),
            ]
        if not manifest:
            # Readers of an empty table still need a file with its schema.
            df.limit(0).write.parquet(f"{folder.path}/part=none")
            manifest = [f"{version}/part=none"]
        folder.write_text(_MANIFEST_NAME, "".join(f"{entry}\n" for entry in manifest))
        snapshot_df = self.spark.read.schema(df.schema).parquet(
            *self._paths(name, manifest)
        )
        self.point_view_at(name, snapshot_df)
