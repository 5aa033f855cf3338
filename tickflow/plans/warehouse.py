"""Catalog tables and views of the trade warehouse.

Tables are stored as Parquet at explicit locations under a warehouse root
(on a cluster, a shared file system), so replacing a table never depends on
the session's default warehouse folder.  Each replacement writes a fresh
location and re-points the catalog entry, so readers of the old version are
never cut off mid-read.  Views are kept in the catalog too: every session that
shares it can query them, and they follow the tables that they name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import run_dir


class Warehouse:
    """Replace tables and publish views in the catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or run_dir(spark, "warehouse")).rstrip("/")

    def _ensure_database(self, name: str) -> None:
        if "." in name:
            db = name.split(".", 1)[0]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")

    def location(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"

    def replace_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name``, replacing any earlier version, and return the table."""
        location = self.location(name)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(location)
        # The old version stays in the catalog until the new one is complete.
        self._ensure_database(name)
        if not partition_by and self._has_columns(name, df):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            return self.spark.table(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, path=location, source="parquet")
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)

    def _has_columns(self, name: str, df: DataFrame) -> bool:
        """Whether table ``name`` exists, unpartitioned, with the columns of ``df``; then only its location need change."""
        if not self.spark.catalog.tableExists(name) or any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            return False
        return [(f.name, f.dataType) for f in self.spark.table(name).schema] == [(f.name, f.dataType) for f in df.schema]

    def create_view(self, name: str, query: str) -> DataFrame:
        """Keep ``query`` in the catalog as view ``name``, which other sessions can query as well."""
        name = f"{self.spark.catalog.currentDatabase()}.{name}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return self.spark.table(name)

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` as a view that SQL in this session can query."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
