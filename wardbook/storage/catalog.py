"""Register warehouse tables as permanent views in Spark's catalog.

A view lists exactly the directories of its table's current version and is replaced after every
write, so analysts see each load atomically and never read partial or superseded data. The views are
shared by all sessions of an application, and across applications if the cluster has a metastore.
"""

import hashlib
from collections import defaultdict
from functools import cached_property

from pyspark.sql import SparkSession

from wardbook.storage import files
from wardbook.storage.table import Table


class Catalog:
    """Manages a warehouse's database, whose name is derived from the warehouse location."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @cached_property
    def database(self) -> str:
        location = files.qualify_path(self.spark, self.root)
        return f"wardbook_{hashlib.sha256(location.encode()).hexdigest()[:12]}"

    def create(self) -> None:
        """Create the database if it does not exist."""
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location"
        self.spark.sql(
            statement,
            {"location": files.qualify_path(self.spark, f"{self.root}/catalog")},
        )

    def publish(self, table: Table) -> None:
        """Point the table's view at its current version, if the database exists."""
        if self.spark.catalog.databaseExists(self.database):
            query = table.view_sql.format(rows=_build_union_sql(table))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.database}.{table.name} AS {query}"
            )


def _build_union_sql(table: Table) -> str:
    """Build a UNION ALL query with one branch per partition to allow partition pruning."""
    excluded_columns = {*table.helper_columns} - {table.partition_by}
    visible_fields = [f for f in table.schema if f.name not in excluded_columns]

    def build_select(source: str, **overrides: str) -> str:
        casts = (
            f"CAST({overrides.get(f.name, f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in visible_fields
        )
        return f"SELECT {', '.join(casts)} {source}"

    def build_scan(pattern: str, partition_expr: str) -> str:
        overrides = {table.partition_by: partition_expr} if table.partition_by else {}
        return build_select(f"FROM parquet.`{pattern.replace('`', '``')}`", **overrides)

    folders, adopted_path, excluded_partitions = table.snapshot()
    root = files.qualify_path(table.spark, table.path)
    paths_by_partition = defaultdict(list)
    for folder in folders:
        relative_path = folder.removeprefix(f"{root}/")
        paths_by_partition[relative_path.partition("/")[2].partition("=")[2]].append(
            relative_path
        )
    branches = [
        build_scan(f"{files.escape_glob(root)}/{{{','.join(paths)}}}", repr(value))
        for value, paths in sorted(paths_by_partition.items())
    ]
    if adopted_path:
        in_list = ", ".join(map(repr, sorted(excluded_partitions)))
        where_clause = (
            f" WHERE {table.partition_sql} NOT IN ({in_list})"
            if excluded_partitions
            else ""
        )
        branches.append(
            build_scan(files.escape_glob(adopted_path), table.partition_sql)
            + where_clause
        )
    empty_query = build_select(
        "WHERE false", **{f.name: "NULL" for f in visible_fields}
    )
    return " UNION ALL ".join(branches) or empty_query
