"""Daily trade CSV files.

The collector's lake holds one CSV file with a header per UTC day and pair,
at ``<base>/YYYY/MM/DD/<lower-case pair>_trades.csv``.  This module writes
processed trades in the same spirit with Spark's partitioned layout (one
folder per year, month, day and pair) or as exactly those files, and scans CSV
trees of either layout with a fixed schema -- no inference pass -- and checked
headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.config import STORAGE
from tickflow.functions.paths import partition_path
from tickflow.functions.time import utc_date
from tickflow.schemas import CSV_TRADE, LAKE_PARTITIONS, TRADE_COLUMNS
from tickflow.sources.named_files import write_named_files

# Timestamps as the collector writes them, e.g. 2024-04-01 00:41:14.142000+00:00;
# the fraction is optional when reading.
CSV_TIMESTAMP_WRITE = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
CSV_TIMESTAMP_READ = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"

# A processed trade as written by the sink: direction is an integer.
SINK_TRADE = T.StructType([
    *[f for f in CSV_TRADE.fields if f.name != "tick_direction"],
    T.StructField("tick_direction", T.IntegerType()),
])

SINK_SCHEMA = T.StructType([
    *SINK_TRADE.fields,
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
])


def write_daily_csv(processed: DataFrame, path: str, mode: str = "append") -> None:
    """Write processed trades as headed CSV files, one folder per UTC day and pair.

    Rows are rebalanced on the folder keys so each folder gets few files,
    while adaptive execution still splits a hot day-and-pair over several.
    """
    d = utc_date("time")
    rows = processed.select(*TRADE_COLUMNS, F.year(d).alias("year"), F.month(d).alias("month"),
                            F.dayofmonth(d).alias("day"), "symbol")
    (rows.withColumn("tick_direction", F.col("tick_direction").cast("int"))
     .hint("rebalance", *LAKE_PARTITIONS)
     .write.mode(mode).partitionBy(*LAKE_PARTITIONS)
     .option("header", True).option("timestampFormat", CSV_TIMESTAMP_WRITE)
     .csv(path))


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back what :func:`write_daily_csv` wrote, with the folder keys as columns."""
    return (spark.read.schema(SINK_SCHEMA).option("header", True).option("enforceSchema", False)
            .option("timestampFormat", CSV_TIMESTAMP_READ).csv(path))


def write_csv_files(trades: DataFrame, path: Column, root: str) -> None:
    """Write each trade to the headed CSV file ``path`` below ``root``, ordered by time and id."""
    line = F.to_csv(F.struct(*CSV_TRADE.fieldNames()), {"timestampFormat": CSV_TIMESTAMP_WRITE})
    write_named_files(trades.select(path.alias("path"), line.alias("line"), "time", "id"), root,
                      ",".join(CSV_TRADE.fieldNames()), ["time", "id"])


def export_daily_files(lake_rows: DataFrame, root: str, base: str = STORAGE.path_base) -> None:
    """Publish lake rows as one CSV file per day and pair, ``<base>/YYYY/MM/DD/<pair>_trades.csv`` below ``root``.

    Rows without a time or a pair belong to no file.
    """
    path = partition_path(base, "year", "month", "day", "symbol")
    write_csv_files(lake_rows.where(F.col("time").isNotNull() & path.isNotNull()), path, root)


def scan_csv_tree(spark: SparkSession, root: str, name_glob: str = "*_trades.csv",
                  schema: T.StructType = CSV_TRADE) -> DataFrame:
    """Every daily trade CSV under ``root`` as one table, with each row's path relative to ``root``.

    The schema is fixed (no inference pass over the data) and each file's
    header is checked against it.  Folders are not taken as partition keys.
    """
    df = (spark.read.schema(schema)
          .option("header", True).option("enforceSchema", False)
          .option("timestampFormat", CSV_TIMESTAMP_READ)
          .option("recursiveFileLookup", True).option("pathGlobFilter", name_glob)
          .csv(root))
    prefix = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"\Q" + prefix + r"\E/(.*)$", 1)
    return df.withColumn("rel_path", rel)
