"""Fixed schemas of the trade data model."""

from __future__ import annotations

from pyspark.sql import types as T

# One element of a trades response body.  Numbers other than id and time
# arrive as quoted decimal text and are kept as text until typed.
WIRE_TRADE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("quoteQty", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("isBuyerMaker", T.BooleanType()),
    T.StructField("isBestMatch", T.BooleanType()),
])

WIRE_BODY = T.ArrayType(WIRE_TRADE)

# A landed response: one row per request to the trades endpoint.
LANDED_RESPONSE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("req_limit", T.IntegerType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A line of a daily trade CSV file, as the collector writes it.
CSV_TRADE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("quoteQty", T.DoubleType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("isBuyerMaker", T.BooleanType()),
    T.StructField("isBestMatch", T.BooleanType()),
    T.StructField("tick_volume", T.DoubleType()),
    T.StructField("tick_direction", T.DoubleType()),
])

# A line of the raw lake table: a CSV line with the file it came from.
LAKE_LINE = T.StructType([*CSV_TRADE.fields, T.StructField("filename", T.StringType())])

# The loaded trades table: every lake line with its path date parts and pair.
TRADES_TABLE = T.StructType([
    *[f for f in CSV_TRADE.fields if f.name != "tick_direction"],
    T.StructField("tick_direction", T.IntegerType()),
    T.StructField("filename", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
])

# A hand-written per-pair settings listing.
SYMBOL_SETTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("limit", T.IntegerType()),
    T.StructField("collection_frequency", T.IntegerType()),
    T.StructField("backfill", T.StructType([
        T.StructField("enabled", T.BooleanType()),
        T.StructField("batchsize", T.IntegerType()),
        T.StructField("rate_limit_decay", T.DoubleType()),
    ])),
])

# A live trade message.
TICK_MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("buyer_maker", T.BooleanType()),
])

# Columns of a processed trade, in order (without partition columns).
TRADE_COLUMNS = ["id", "price", "qty", "quoteQty", "time", "isBuyerMaker", "isBestMatch",
                 "tick_volume", "tick_direction"]

# Partition keys of the day-and-pair lake.
LAKE_PARTITIONS = ["year", "month", "day", "symbol"]

# Columns of a row in the partitioned lake, as read back.
LAKE_COLUMNS = ["symbol", "year", "month", "day", *TRADE_COLUMNS]

# Stored lake schema: processed trade, the batch that wrote it (NULL for
# imported lines) and the partition columns last.
LAKE_STORED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("quoteQty", T.DoubleType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("isBuyerMaker", T.BooleanType()),
    T.StructField("isBestMatch", T.BooleanType()),
    T.StructField("tick_volume", T.DoubleType()),
    T.StructField("tick_direction", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
])

# Candle columns after the symbol and bucket columns.
CANDLE_VALUES = ["open", "high", "low", "close", "volume", "trade_count"]
