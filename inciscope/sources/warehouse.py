"""Versioned tables stored as plain Parquet folders that jobs append to or replace.

Each table is stored in ``<root>/<table>/v<number>``. Appends add files to the current version. A
replacement is written as the next version and becomes current only once it is marked complete,
so a failed run leaves the previous version readable. Each table supports one writer at a time.

Small updates to a large table go to its change log, ``changes-v<number>``, which is merged on
read. Once the log exceeds a threshold, it is compacted into a new version.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, zeroifnull

from inciscope.operators.numbering import (
    max_id,
    with_deterministic_ids,
    with_serial_ids,
)
from inciscope.operators.rows import cached
from inciscope.schema import WAREHOUSE_TABLES, Table
from inciscope.session import run_concurrently
from inciscope.sources import folders
from inciscope.sources.change_log import (
    DELETED_COLUMN,
    SEQUENCE_COLUMN,
    log_ddl,
    merge_on_read_sql,
)

# Spark's _SUCCESS marker is unsuitable because cloud committers remove it during appends.
_COMPLETION_MARKER = "_complete"

# Streams replace tables on every batch. A writer retains this many of its own versions for readers.
_OWN_VERSIONS_TO_RETAIN = 3

# Above this size, a batch does extra work to avoid shuffling, scanning or rewriting the table.
LARGE_TABLE_BYTES = 64 << 20

# Compact a change log once it exceeds this fraction of the table size or reaches this file count.
_COMPACTION_RATIO = 1 / 8
_COMPACTION_FILE_THRESHOLD = 10_000


class Warehouse:
    """Reads and writes the tables under ``root``. A table that was never written reads as empty.

    ``base_paths`` maps tables to external Parquet data that seeds them. It is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_paths: Mapping[Table, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self._base = dict(base_paths or {})
        self._own_versions: dict[str, list[str]] = defaultdict(list)

    def read(self, table: Table) -> DataFrame:
        """Read the current state of the table. Call again to see later writes."""
        paths = self._paths(table)
        if not paths:
            return _conform_to_schema(self.spark.range(0).select(), table).limit(0)
        df = self.spark.read.schema(table.ddl).parquet(*paths)
        if not self._has_log(table):
            return df
        log_df = self.spark.read.schema(log_ddl(table)).parquet(self._log(table))
        return self.spark.sql(
            merge_on_read_sql(table, "{rows}", "{log}"), rows=df, log=log_df
        )

    @contextmanager
    def with_stored_keys(
        self, table: Table, batch_df: DataFrame, among: DataFrame | None = None
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the batch and a subset of the stored keys that includes all matches for it.

        An anti join would shuffle a large table's keys even for a small batch. To avoid that, the
        batch is cached and the stored keys are filtered to its key range, then semi-joined with it.

        If only a few values of the first key column can already exist, pass them as ``among``.
        They are broadcast and used instead of the batch to filter the stored keys.
        """
        keys = self.read(table).select(*table.key)
        if among is not None:
            # Broadcasting the result too would put the batch's last step and its sort in one task.
            yield batch_df, _filter_matching_keys(keys, broadcast(among)).hint("merge")
            return
        if not self._is_large(table):
            yield batch_df, keys
            return
        with cached(batch_df), cached(
            batch_df.select(*table.key).distinct()
        ) as batch_keys:
            yield batch_df, _filter_matching_keys(keys, batch_keys)

    def last_id(self, table: Table) -> Column:
        """Return the maximum ID in use, with one scalar subquery per primary or foreign key column.

        Foreign key values count even if the referenced row was deleted. Reusing such an ID
        would link the orphaned rows to the new row.
        """
        id_dfs = [self._highest_ids(table, "id")]
        for child in WAREHOUSE_TABLES:
            for column, parent in child.parents.items():
                if parent is table:
                    id_dfs.append(self._highest_ids(child, column))
        max_ids = (max_id(df.toDF("id"), if_empty=None) for df in id_dfs)
        return zeroifnull(greatest(lit(None), *max_ids))

    def last_ids(self, *tables: Table) -> dict[Table, int]:
        """Return each table's `last_id`, using one query so that Spark can merge repeated scans."""
        max_ids = (
            self.spark.range(1, numPartitions=1)
            .select(*map(self.last_id, tables))
            .first()
        )
        return dict(zip(tables, max_ids))

    def append(self, table: Table, df: DataFrame) -> int:
        """Append the rows and return the row count. Missing columns are stored as null."""
        if table.primary_key != "id" and self._has_log(table):
            # Unlike a generated ID, this key may already have a tombstone in the change log.
            return self._log_changes(
                table,
                _conform_to_schema(df, table).withColumn(DELETED_COLUMN, lit(False)),
            )
        return self._add_files(
            table, _conform_to_schema(df, table), self.location(table)
        )

    def insert_new(
        self,
        table: Table,
        df: DataFrame,
        repeatable_ids: bool = False,
        after: int | None = None,
        among: DataFrame | None = None,
    ) -> int:
        """Insert rows whose key is not yet stored and return their count. Keys must be unique.

        The call is idempotent, and a retry completes an interrupted write. Generated IDs exceed
        all IDs in use. ``repeatable_ids`` makes them independent of partitioning, at the cost
        of an extra shuffle. ``after`` is the table's `last_id`, if already known.
        For ``among``, see `with_stored_keys`.
        """
        with self.with_stored_keys(table, df, among) as (df, stored_keys):
            new_df = df.join(stored_keys, table.key, "left_anti")
            if repeatable_ids or table.primary_key not in df.columns:
                id_offset = self.last_id(table) if after is None else after
                if repeatable_ids:
                    new_df = with_deterministic_ids(new_df, table.key, after=id_offset)
                else:
                    new_df = with_serial_ids(new_df, after=id_offset)
            return self.append(table, new_df.sortWithinPartitions(*table.key))

    def replace(self, table: Table, df: DataFrame, note: str = "") -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself.

        ``note`` is a one-word tag that is retained until the table is replaced again.
        """
        folder = self._folder(table, max(self._versions(table), default=0) + 1)
        _conform_to_schema(df, table).write.parquet(folder)
        folders.make_folder(self.spark, f"{folder}/{_COMPLETION_MARKER}/{note}")
        self._refresh_catalog(table)
        own_versions = self._own_versions[table.name]
        own_versions.append(folder)
        if len(own_versions) > _OWN_VERSIONS_TO_RETAIN:
            fs, oldest_path = folders.resolve_hadoop_path(
                self.spark, own_versions.pop(0)
            )
            fs.delete(oldest_path, True)

    def upsert(
        self, table: Table, df: DataFrame, deleted: Column | bool = False
    ) -> int:
        """Upsert rows by ``table.identity``, which must be unique in ``df``, and return the count.

        Rows where ``deleted`` is true delete the stored row instead. Small tables are rewritten,
        while changes to large tables go to the change log. Empty input is a no-op.
        """
        with cached(
            _conform_to_schema(
                df.withColumn(DELETED_COLUMN, lit(deleted)), table, DELETED_COLUMN
            )
        ) as changes:
            count = changes.count()
            if count and self._is_large(table):
                self._log_changes(table, changes)
            elif count:
                unchanged_df = self.read(table).join(
                    changes, table.identity, "left_anti"
                )
                upserts_df = changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
                self.replace(
                    table, unchanged_df.unionByName(upserts_df), self.note(table)
                )
        return count

    def delete(self, table: Table, df: DataFrame) -> int:
        """Delete the given rows from the table and return their count."""
        return self.upsert(table, df, deleted=True)

    def note(self, table: Table) -> str:
        """Return the note recorded by the table's last `replace`."""
        return "".join(
            folders.list_children(
                self.spark, f"{self.location(table)}/{_COMPLETION_MARKER}"
            )
        )

    def version(self, table: Table) -> int:
        """Return the table's current version number."""
        for version in reversed(self._versions(table)):
            if folders.exists(
                self.spark, f"{self._folder(table, version)}/{_COMPLETION_MARKER}"
            ):
                return version
        return 0

    def location(self, table: Table) -> str:
        """Return the folder of the table's current version, where appends are written."""
        return self._folder(table, self.version(table))

    def superseded(self, table: Table) -> list[str]:
        """List the folders of older versions and change logs, for use by a retention policy."""
        current = self.version(table)
        old_names = {
            f"{prefix}{version}"
            for prefix in ("v", "changes-v")
            for version in range(current)
        }
        table_dir = f"{self.root}/{table.name}"
        return [
            f"{table_dir}/{name}"
            for name in folders.list_children(self.spark, table_dir)
            if name in old_names
        ]

    def register(self, database: str) -> None:
        """Register the six main tables in a catalog database and keep it in sync on later writes.

        Stored rows are unchanged. Raises ``ValueError`` if the warehouse does not own the database.
        """
        database_dir = f"{self.root}/_databases/{database}"
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) COMMENT {root} LOCATION {home}",
            name=database,
            root=self.root,
            home=database_dir,
        )
        if not self._owns(database):
            raise ValueError(
                f"Database {database} exists and does not belong to {self.root}"
            )
        folders.make_folder(self.spark, database_dir)
        tasks = (partial(self._declare, database, table) for table in WAREHOUSE_TABLES)
        run_concurrently(self.spark, *tasks)

    def _declare(self, database: str, table: Table) -> None:
        if table in self._base and self.version(table) == 0:
            # A catalog table has a single location, and SQL must never write to the base data.
            self.replace(table, self.read(table))
        folders.make_folder(self.spark, self.location(table))
        self._describe(f"{database}.{table.name}", table)

    def _refresh_catalog(self, table: Table) -> None:
        for database in folders.list_children(self.spark, f"{self.root}/_databases"):
            name = f"{database}.{table.name}"
            if self._owns(database) and self.spark.catalog.tableExists(name):
                self._describe(name, table)

    def _describe(self, name: str, table: Table) -> None:
        """Register ``name`` as an external table, or a merge-on-read view if a change log exists."""
        sql = partial(self.spark.sql, name=name, folder=self.location(table))
        catalog = self.spark.catalog
        target_type = "VIEW" if self._has_log(table) else "EXTERNAL"
        current_type = catalog.tableExists(name) and catalog.getTable(name).tableType
        if current_type in ("VIEW", "EXTERNAL") and current_type != target_type:
            sql(
                f"DROP {'VIEW' if current_type == 'VIEW' else 'TABLE'} IDENTIFIER({{name}})"
            )
        if target_type == "VIEW":
            table_ref, log_ref = (
                f"parquet.`{path}`" for path in (self.location(table), self._log(table))
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {merge_on_read_sql(table, table_ref, log_ref)}"
            )
        elif current_type == target_type:
            sql("ALTER TABLE IDENTIFIER({name}) SET LOCATION {folder}")
            catalog.refreshTable(name)
        else:
            definition = f"({table.ddl}) USING parquet"
            sql(f"CREATE TABLE IDENTIFIER({{name}}) {definition} LOCATION {{folder}}")

    def _owns(self, database: str) -> bool:
        catalog = self.spark.catalog
        return (
            catalog.databaseExists(database)
            and catalog.getDatabase(database).description == self.root
        )

    def _add_files(self, table: Table, df: DataFrame, folder: str) -> int:
        max_ids = self._id_marks(table)
        observation = Observation()
        metrics = (
            greatest(F.max(key), lit(prev_max)).alias(key)
            for key, prev_max in max_ids.items()
        )
        df.observe(observation, F.count("*").alias("rows"), *metrics).write.parquet(
            folder, "append"
        )
        self._refresh_catalog(table)
        self._mark_ids(table, {name: observation.get[name] for name in max_ids})
        return observation.get["rows"]

    def _log_changes(self, table: Table, changes: DataFrame) -> int:
        log_dir = self._log(table)
        # Every write adds files, so the file count serves as an increasing sequence number.
        num_files = self._log_files(table)
        count = self._add_files(
            table, changes.withColumn(SEQUENCE_COLUMN, lit(num_files)), log_dir
        )
        if num_files >= _COMPACTION_FILE_THRESHOLD or folders.size(
            self.spark, log_dir
        ) > _COMPACTION_RATIO * self._bytes(table):
            self.replace(table, self.read(table), self.note(table))
        return count

    def _highest_ids(self, table: Table, column: str) -> DataFrame:
        """Return IDs that include the column's maximum. Large tables are scanned only once."""
        if not self._is_large(table):
            return self.read(table).select(column)
        max_ids = self._id_marks(table)
        if column not in max_ids:
            unmerged_df = self.spark.read.schema(table.ddl).parquet(
                *self._paths_with_log(table)
            )
            id_columns = {table.primary_key, *table.parents}
            max_exprs = (zeroifnull(F.max(name)).alias(name) for name in id_columns)
            max_ids = unmerged_df.agg(*max_exprs).first().asDict()
            self._mark_ids(table, max_ids)
        return self.spark.range(max_ids[column], max_ids[column] + 1, numPartitions=1)

    def _id_marks(self, table: Table) -> dict[str, int]:
        if not folders.exists(self.spark, f"{self.root}/{table.name}/_highest"):
            return {}
        markers = (
            name.split("=")
            for name in folders.list_children(self.spark, self._marks(table))
        )
        return {column: int(value) for column, value in markers}

    def _mark_ids(self, table: Table, max_ids: Mapping[str, int]) -> None:
        for column, value in max_ids.items():
            folders.make_folder(self.spark, f"{self._marks(table)}/{column}={value}")

    def _marks(self, table: Table) -> str:
        """Return the folder of the table's ID high-water marks.

        The path includes the table size, so a write that records no marks invalidates the old ones.
        """
        return f"{self.root}/{table.name}/_highest/v{self.version(table)}-{self._bytes(table)}"

    def _bytes(self, table: Table) -> int:
        return sum(
            folders.size(self.spark, path) for path in self._paths_with_log(table)
        )

    def _paths_with_log(self, table: Table) -> list[str]:
        return self._paths(table) + ([self._log(table)] if self._has_log(table) else [])

    def _is_large(self, table: Table) -> bool:
        return self._bytes(table) > LARGE_TABLE_BYTES

    def _log(self, table: Table) -> str:
        return f"{self.root}/{table.name}/changes-v{self.version(table)}"

    def _has_log(self, table: Table) -> bool:
        return self._log_files(table) > 0

    def _log_files(self, table: Table) -> int:
        return sum(
            name[0] not in "._"
            for name in folders.list_children(self.spark, self._log(table))
        )

    def _paths(self, table: Table) -> list[str]:
        version = self.version(table)
        base_paths = [self._base[table]] if version == 0 and table in self._base else []
        folder = self._folder(table, version)
        return (
            [*base_paths, folder] if folders.exists(self.spark, folder) else base_paths
        )

    def _folder(self, table: Table, version: int) -> str:
        return f"{self.root}/{table.name}/v{version}"

    def _versions(self, table: Table) -> list[int]:
        names = folders.list_children(self.spark, f"{self.root}/{table.name}")
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))


def _filter_matching_keys(keys: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi-join ``keys`` with ``lookup_df``, using a range filter to skip irrelevant files."""
    leading_col = col(keys.columns[0])
    low, high = map(lit, lookup_df.agg(F.min(leading_col), F.max(leading_col)).first())
    return keys.filter(leading_col.between(low, high)).join(
        lookup_df, lookup_df.columns, "semi"
    )


def _conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        ),
        *extra_columns,
    )
