"""Versioned tables stored as one directory per write.

Spark's appends and overwrites are not atomic on plain files, so each write goes to a new,
numbered directory and is committed once Spark adds its ``_SUCCESS`` marker::

    service_requests/write=00000001.overwrite/created_year=2023/part-...
    service_requests/write=00000002.append/created_year=2024/part-...

Incomplete writes are therefore invisible, and readers get snapshot isolation. Files are never
deleted; ``superseded`` lists the directories that a retention policy may remove. A table supports
one writer at a time and any number of readers.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType

from wardbook.storage import files

# An append keeps all existing rows and an overwrite supersedes them all. A replace supersedes the
# partitions it writes to. A merge or delete supersedes those named by its ``_hides-`` markers.
APPEND = "append"
OVERWRITE = "overwrite"
REPLACE = "replace"
MERGE = "merge"
DELETE = "delete"

_FINISHED, _HIDES = "_SUCCESS", "_hides-"


class Write(NamedTuple):
    """Metadata for a single table write, parsed from its directory name."""

    version: int
    kind: str
    tag: str
    folder: str

    @classmethod
    def at(cls, write_dir: str) -> "Write":
        version, kind, *tag = write_dir.rpartition("/write=")[2].split(".", 2)
        return cls(int(version), kind, "".join(tag), write_dir)


class Snapshot(NamedTuple):
    """The data paths of a table version. ``hidden`` partitions are excluded from adopted data."""

    folders: list[str]
    adopted: str | None
    hidden: set[str]


class Table:
    """A versioned table with a fixed schema, optionally partitioned by ``partition_by``.

    Subclasses add derived columns in ``with_derived``, distribute a partition across tasks by the
    SQL expressions in ``cluster_by``, sort each file by ``sort_order``, and list internal storage
    columns in ``helper_columns``. For the catalog, ``view_sql`` is the SQL equivalent of
    ``contents``, and ``partition_sql`` is the expression that derives a row's partition value.
    """

    file_format = "parquet"
    file_options: dict[str, str] = {}
    cluster_by: tuple[str, ...] = ()
    sort_order: tuple[str, ...] = ()
    helper_columns: tuple[str, ...] = ()
    view_sql = "{rows}"
    partition_sql = "NULL"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.schema = schema
        self.partition_by = partition_by
        self.after_write: Callable[[Table], None] | None = None
        self._definition_file = f"{self.path}/_table.json"

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add derived columns. The base implementation adds none."""
        return df

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, self._definition_file)

    def create(self, adopt: str | None = None) -> "Table":
        """Create the table if it does not exist.

        ``adopt`` is the path of existing Parquet data to use as the initial contents. That data
        is read in place and is never modified.
        """
        if self.exists():
            return self
        if adopt and not files.exists(self.spark, adopt):
            raise FileNotFoundError(f"there is nothing to adopt at {adopt}")
        adopted_path = adopt and files.qualify_path(self.spark, adopt)
        definition = {"schema": self.schema.jsonValue(), "adopted": adopted_path}
        files.write_text(self.spark, self._definition_file, json.dumps(definition))
        return self

    def stored_schema(self) -> StructType:
        """Return the schema that the table was created with."""
        return StructType.fromJson(self._definition()["schema"])

    def writes(self) -> list[Write]:
        """Return the committed writes, oldest first."""
        return list(self._finished(self._begun()))

    def last_write(self) -> Write | None:
        """Return the latest committed write, if any."""
        return next(filter(self._is_finished, reversed(self._begun())), None)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return write.version if (write := self.last_write()) else 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Resolve the latest or given version's data paths, skipping writes before an overwrite."""
        recent_writes = []
        adopted_path = self._definition()["adopted"] if self.exists() else None
        for write in reversed(self._begun()):
            if version is None or write.version <= version:
                recent_writes.append(write)
                if write.kind == OVERWRITE and self._is_finished(write):
                    adopted_path = None
                    break
        data_dirs, hidden_partitions = [], set()
        for write, entries in self._finished(recent_writes).items():
            partition_dirs = self._partitions(write, entries)
            data_dirs += [
                path
                for value, path in partition_dirs.items()
                if value not in hidden_partitions
            ]
            hidden_partitions.update(
                name.removeprefix(_HIDES) for name in entries if name.startswith(_HIDES)
            )
            if write.kind == REPLACE:
                hidden_partitions.update(partition_dirs)
        return Snapshot(data_dirs, adopted_path, hidden_partitions)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest or given version. Later writes do not affect the result."""
        data_dirs, adopted_path, hidden_partitions = self.snapshot(version)
        df = self._scan(data_dirs)
        if not adopted_path:
            return df
        adopted_df = self._conformed(
            self.spark.read.schema(self.schema).parquet(adopted_path)
        )
        if hidden_partitions:
            adopted_df = adopted_df.filter(
                ~col(self.partition_by).cast("string").isin(hidden_partitions)
            )
        return adopted_df.unionByName(df) if data_dirs else adopted_df

    def contents(self) -> DataFrame:
        """Return the user-facing view of the table, without helper columns."""
        return self.read().drop(*self.helper_columns)

    def read_writes(self, writes: Iterable[Write]) -> DataFrame:
        """Read the rows stored by the given writes."""
        return self._scan([write.folder for write in writes])

    def superseded(self) -> list[str]:
        """Return the committed data directories that only earlier versions reference."""
        active_dirs = set(self.snapshot().folders)
        committed = self._finished(self._begun())
        dirs_per_write = (
            self._partitions(write, entries).values()
            for write, entries in committed.items()
        )
        return [
            path
            for data_dirs in dirs_per_write
            for path in data_dirs
            if path not in active_dirs
        ]

    def append(self, df: DataFrame, tag: str = "") -> Write:
        """Append rows. Like all writes, this is skipped if ``tag`` has already been committed."""
        return self._write(df, APPEND, tag)

    def overwrite(
        self, df: DataFrame, tag: str = "", keep_tasks: bool = False
    ) -> Write:
        """Overwrite the table. With ``keep_tasks``, files follow the DataFrame's partitioning."""
        return self._write(df, OVERWRITE, tag, keep_tasks)

    def replace_partitions(self, df: DataFrame, keep_tasks: bool = False) -> Write:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._write(df, REPLACE, "", keep_tasks)

    def merge(
        self,
        source_df: DataFrame,
        keys: list[str],
        tag: str = "",
        retire: DataFrame | None = None,
    ) -> Write:
        """Upsert ``source_df`` on ``keys``, or replace the existing rows in ``retire`` if given.

        Only partitions with replaced rows are rewritten; others are appended to. Keys must not be
        null. The inputs are evaluated several times, so materialize expensive ones first.
        """
        target_df = self.read()
        source_df = self._conformed(source_df)
        if not self.partition_by:
            replaced_keys_df = (source_df if retire is None else retire).select(keys)
            return self.overwrite(
                target_df.join(replaced_keys_df, keys, "left_anti").unionByName(
                    source_df
                ),
                tag,
            )
        if retire is None:
            if self.partition_by in keys:
                target_df = target_df.filter(
                    col(self.partition_by).isin(self._partitions_of(source_df))
                )
            retire = target_df.join(source_df.select(keys), keys, "left_semi")
        affected_partitions = self._partitions_of(retire)
        retained_df = target_df.filter(col(self.partition_by).isin(affected_partitions))
        retained_df = retained_df.join(retire.select(keys), keys, "left_anti")
        return self._write(
            retained_df.unionByName(source_df),
            MERGE if affected_partitions else APPEND,
            tag,
            hides=affected_partitions,
        )

    def delete(self, condition: Column) -> None:
        """Delete the rows matching ``condition`` from a partitioned table in a single write."""
        target_df = self.read()
        if affected_partitions := self._partitions_of(target_df.filter(condition)):
            is_retained = col(self.partition_by).isin(
                affected_partitions
            ) & ~condition.eqNullSafe(True)
            self._write(
                target_df.filter(is_retained), DELETE, "", hides=affected_partitions
            )

    def _definition(self) -> dict:
        return json.loads(files.read_text(self.spark, self._definition_file))

    def _partitions_of(self, df: DataFrame) -> list:
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def _conformed(self, df: DataFrame) -> DataFrame:
        return self.with_derived(df).to(self.schema)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str,
        keep_tasks: bool = False,
        hides: Sequence = (),
    ) -> Write:
        if tag and (
            matching_writes := [write for write in self.writes() if write.tag == tag]
        ):
            return matching_writes[0]
        version = max((write.version for write in self._begun()), default=0) + 1
        write_dir = f"{self.path}/write={version:08d}.{kind}" + (
            f".{tag}" if tag else ""
        )
        for value in hides:
            files.make_folder(self.spark, f"{write_dir}/{_HIDES}{value}")

        df = self._conformed(df)
        if self.partition_by and not keep_tasks:
            # Rebalancing coalesces small clusters into one task and splits large ones across tasks.
            cluster_key = xxhash64(self.partition_by, *map(expr, self.cluster_by))
            df = df.withColumn("_cluster", cluster_key).hint("rebalance", "_cluster")
        if self.sort_order:
            df = df.sortWithinPartitions(*self.sort_order)
        writer = df.drop("_cluster").write.mode("append")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            write_dir,
            self.file_format,
            partitionBy=self.partition_by,
            **self.file_options,
        )
        if self.after_write:
            self.after_write(self)
        return Write.at(write_dir)

    def _begun(self) -> list[Write]:
        if not files.exists(self.spark, self.path):
            return []
        paths = files.children(self.spark, [self.path])
        return [
            Write.at(path)
            for path in paths
            if path.rpartition("/")[2].startswith("write=")
        ]

    def _is_finished(self, write: Write) -> bool:
        return files.exists(self.spark, f"{write.folder}/{_FINISHED}")

    def _finished(self, writes: list[Write]) -> dict[Write, list[str]]:
        """Map each committed write in ``writes`` to its directory listing, preserving order."""
        listings = {write.folder: [] for write in writes}
        for path in files.children(self.spark, list(listings)):
            write_dir, _, name = path.rpartition("/")
            listings[write_dir].append(name)
        return {
            write: listings[write.folder]
            for write in writes
            if _FINISHED in listings[write.folder]
        }

    def _partitions(self, write: Write, entries: list[str]) -> dict[str, str]:
        """Return a write's data directories, keyed by partition value."""
        if not self.partition_by:
            return {"": write.folder}
        partition_names = (
            name for name in entries if name.startswith(f"{self.partition_by}=")
        )
        return {
            name.partition("=")[2]: f"{write.folder}/{name}" for name in partition_names
        }

    def _scan(self, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            return self.spark.range(0).limit(0).drop("id").to(self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.load(data_dirs, self.file_format, **self.file_options).select(
            self.schema.names
        )


def get_or_create_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> Table:
    """Return the table at ``path``, creating it with the schema of ``df`` if it does not exist.

    The partition column is treated as a helper column and hidden from users.
    """
    table = Table(df.sparkSession, path, df.schema.toNullable(), partition_by)
    table.helper_columns = (partition_by,) if partition_by else ()
    return table.create()


def save_as_table(df: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with ``df`` as a new version."""
    table = get_or_create_table(df, path)
    table.overwrite(df)
    return table
