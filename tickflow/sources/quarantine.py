"""The quarantine of rejected responses.

Every landed response that carries no usable trade array is kept with the
reason, keyed by batch and partitioned by the UTC date of the request, so
rejects can be inspected and replayed.  Writing the same rejects again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.time import utc_date
from tickflow.sources.lake import TradeLake

REJECT_STORED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("request_date", T.DateType()),
])


def quarantine(spark: SparkSession, path: str) -> TradeLake:
    """The rejected-response store at ``path``, keyed by batch."""
    return TradeLake(spark, path, ["request_date"], REJECT_STORED, ["batch_id"])


def rejects_rows(classified: DataFrame) -> DataFrame:
    """Rejected responses of a classified set as quarantine rows."""
    return classified.where(~F.col("accepted")).select(
        "batch_id", "symbol", "status", "reason", "requested_at",
        utc_date("requested_at").alias("request_date"))
