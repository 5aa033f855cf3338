"""Readers for the raw tables of a trade data folder.

A folder holds one Parquet file per table: ``lake_trades`` (lines of the
daily CSV lake with their file name), ``landed_responses`` (one row per
request to the trades endpoint), ``tick_stream`` (live trade messages) and
``symbol_settings`` (hand-written per-pair settings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickflow.schemas import LAKE_LINE, LANDED_RESPONSE, SYMBOL_SETTINGS, TICK_MESSAGE

LAKE_TRADES = "lake_trades"
LANDED_RESPONSES = "landed_responses"
TICK_STREAM = "tick_stream"
SYMBOL_SETTINGS_TABLE = "symbol_settings"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table, with an explicit schema when given (columns bound by name)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def lake_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LAKE_TRADES, LAKE_LINE)


def landed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED_RESPONSES, LANDED_RESPONSE)


def tick_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TICK_STREAM, TICK_MESSAGE)


def symbol_settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SYMBOL_SETTINGS_TABLE, SYMBOL_SETTINGS)
