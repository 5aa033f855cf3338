"""Live candles from the trade message stream.

Rules, per message in arrival (seq) order:

* the watermark before a message is the largest trade time of all earlier
  trade messages (any pair, copies included) minus the allowed lateness;
* a trade counts once, at its first arrival, if its price is positive and
  its window ends after the watermark before that arrival -- otherwise it is
  late and goes to the side table of late trades;
* a window is emitted once, final, as soon as the watermark passes its end.

Spark's built-in watermark advances only between micro-batches, so its
verdicts would depend on how the stream was cut into batches.  This job
applies the per-message rule inside each micro-batch (a running maximum
over seq, computed per seq range and stitched with a small prefix table) and
carries its state between batches in versioned files:

* ``clock``     -- the largest trade time seen so far;
* ``open``      -- partial candles of windows not yet emitted (bounded by
  the lateness, not by the stream);
* ``seen``      -- keys of every first arrival, partitioned by trade date so
  a copy is checked only against its own day;
* ``lookback``  -- the latest emitted candles per pair;
* ``corrected`` -- if asked for, all closed candles with the late trades
  added, partitioned by day: a batch rewrites the days that it closes or
  corrects candles of, as a new version of each.

Every output of micro-batch N is written under ``epoch=N`` with an
overwrite, and the state read by batch N is the latest one written before
it, so a replayed batch reproduces exactly what it wrote: a restart neither
loses nor repeats a candle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow.config import STREAM
from tickflow.functions.numbers import decimal_text_to_double
from tickflow.functions.time import bucket_start_ms, epoch_ms_to_timestamp, interval_seconds
from tickflow.session import checkpoint_root

SEQ_CHUNK_BITS = 16  # seq range of one running-maximum task: 65,536 sequence numbers

CANDLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
])

_KEY = T.StructType([
    T.StructField("t", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("p", T.DoubleType()),
])

OPEN_STATE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("open_key", _KEY),
    T.StructField("close_key", _KEY),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
])

CORRECTED_STATE = T.StructType([
    *OPEN_STATE.fields,
    T.StructField("late_count", T.LongType()),
    T.StructField("day", T.LongType()),
    T.StructField("epoch", T.LongType()),
])

LATE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("trade_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
])

SEEN = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("trade_day", T.LongType()),
    T.StructField("epoch", T.LongType()),
])

LOOKBACK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
])


def with_watermark_before(messages: DataFrame, prior_max_ms: int | None, lateness_ms: int) -> DataFrame:
    """Add ``wm_before``: the largest trade time of all earlier trade messages, minus the lateness.

    Earlier means lower seq, in this batch or (through ``prior_max_ms``) any
    batch before it.  Each seq range is scanned by one task; a small table
    of per-range maxima supplies what came before the range.
    """
    trade_time = F.when(F.col("event_type") == "trade", F.col("trade_time"))
    m = messages.withColumns({"_chunk": F.shiftright("seq", SEQ_CHUNK_BITS), "_tt": trade_time})
    chunk_max = m.groupBy("_chunk").agg(F.max("_tt").alias("_cmax"))
    earlier_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("_chunk", F.max("_cmax").over(earlier_chunks).alias("_before_chunk"))
    in_chunk = Window.partitionBy("_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_before_in_chunk", F.max("_tt").over(in_chunk)).join(prefix, "_chunk", "left")
    prior = F.lit(prior_max_ms).cast("long")
    latest = F.greatest(prior, F.col("_before_chunk"), F.col("_before_in_chunk"))
    return m.withColumn("wm_before", latest - F.lit(lateness_ms)) \
            .drop("_chunk", "_tt", "_before_chunk", "_before_in_chunk")


def partial_candles(trades: DataFrame) -> DataFrame:
    """What a set of trades adds to the candle of each pair and window."""
    key = F.struct(F.col("trade_time").alias("t"), F.col("trade_id").alias("id"), F.col("_price").alias("p"))
    return trades.groupBy("symbol", F.col("_start").alias("start_ms")).agg(
        F.min(key).alias("open_key"), F.max(key).alias("close_key"),
        F.max("_price").alias("high"), F.min("_price").alias("low"),
        F.sum(F.col("_price") * F.col("_qty")).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"))


def joined_candles(parts: DataFrame, *also_summed: str) -> DataFrame:
    """One partial candle per pair and window out of several."""
    return parts.groupBy("symbol", "start_ms").agg(
        F.min("open_key").alias("open_key"), F.max("close_key").alias("close_key"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
        *[F.sum(c).cast("long").alias(c) for c in ("trade_count", *also_summed)])


class LiveCandles:
    """State and outputs of the live candle job under ``root``.

    With ``keep_corrected``, the job also keeps a table of closed candles that
    late trades correct; set it from the job's first run on.
    """

    def __init__(self, spark: SparkSession, root: str, interval: str = STREAM.candlestick_interval,
                 lateness_ms: int = STREAM.watermark_ms, max_lookback: int = STREAM.max_lookback,
                 keep_corrected: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.interval = interval
        self.step_ms = interval_seconds(interval) * 1000
        self.lateness_ms = lateness_ms
        self.max_lookback = max_lookback
        self.keep_corrected = keep_corrected

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return self.spark.createDataFrame([], schema)
            raise

    def _epoch_rows(self, name: str, schema: T.StructType, epoch: int | None) -> DataFrame:
        rows = self._read(name, T.StructType([*schema.fields, T.StructField("epoch", T.LongType())]))
        if epoch is None:
            return rows.where(F.lit(False)).drop("epoch")
        return rows.where(F.col("epoch") == epoch).drop("epoch")

    def _write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self._path(name)}/epoch={epoch}")

    # ------------------------------------------------------------ outputs

    def candles(self) -> DataFrame:
        """Every emitted candle."""
        return self._read("candles", T.StructType([*CANDLE.fields, T.StructField("epoch", T.LongType())])) \
            .drop("epoch")

    def late_trades(self) -> DataFrame:
        """Every trade dropped as late."""
        return self._read("late", T.StructType([*LATE.fields, T.StructField("epoch", T.LongType())])) \
            .drop("epoch")

    def lookback(self) -> DataFrame:
        """The latest ``max_lookback`` emitted candles per pair after the last batch."""
        return self._epoch_rows("lookback", LOOKBACK, self._last_epoch(None))

    def corrected_candles(self) -> DataFrame:
        """Every closed candle with its late trades, and how many those are (``late_count``)."""
        last = self._last_epoch(None)
        return self._as_candles(self._corrected_state(-1 if last is None else last), "late_count")

    def _as_candles(self, parts: DataFrame, *more: str) -> DataFrame:
        return parts.select(
            "symbol", epoch_ms_to_timestamp("start_ms").alias("window_start"),
            epoch_ms_to_timestamp(F.col("start_ms") + self.step_ms).alias("window_end"),
            F.col("open_key.p").alias("open"), "high", "low", F.col("close_key.p").alias("close"),
            "volume", "trade_count", *more)

    # ------------------------------------------------------------ state

    def _corrected_state(self, last: int, days: list[int] | None = None) -> DataFrame:
        """The corrected candles after batch ``last``: the latest version of each day, or of the given days."""
        rows = self._read("corrected", CORRECTED_STATE).where(F.col("epoch") <= last)
        if days is not None:
            rows = rows.where(F.col("day").isin(days))
        # Only folder names are needed to tell the versions; there is one row per day.
        latest = rows.groupBy("day").agg(F.max("epoch").alias("epoch"))
        return rows.join(F.broadcast(latest), ["day", "epoch"]).drop("day", "epoch")

    def _correct(self, closed: DataFrame, late: DataFrame, epoch: int) -> None:
        """Add newly closed candles and late trades to the stored candles of their days."""
        added = closed.withColumn("late_count", F.lit(0).cast("long")) \
            .unionByName(late.withColumn("late_count", F.col("trade_count"))).checkpoint()
        day = F.floor(F.col("start_ms") / 86_400_000).cast("long")
        days = [r[0] for r in added.select(day).distinct().collect()]
        candles = joined_candles(self._corrected_state(epoch - 1, days).unionByName(added), "late_count")
        candles.withColumns({"day": day, "epoch": F.lit(epoch).cast("long")}) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day", "epoch").parquet(self._path("corrected"))

    def _prior_state(self, before: int | None) -> tuple[int | None, int | None]:
        """The last completed epoch before ``before`` and its clock, in one read."""
        clock = self._read("clock", T.StructType([T.StructField("max_ms", T.LongType()),
                                                  T.StructField("epoch", T.LongType())]))
        if before is not None:
            clock = clock.where(F.col("epoch") < before)
        row = clock.agg(F.max("epoch"), F.max_by("max_ms", "epoch")).first()
        return row[0], row[1]

    def _last_epoch(self, before: int | None) -> int | None:
        return self._prior_state(before)[0]

    # ------------------------------------------------------------ one micro-batch

    def process(self, batch: DataFrame, epoch: int) -> None:
        checkpoint_root(self.spark)
        prior_epoch, prior_max = self._prior_state(epoch)
        msgs = with_watermark_before(batch, prior_max, self.lateness_ms)
        trades = msgs.where(F.col("event_type") == "trade")

        firsts = trades.groupBy("symbol", "trade_id").agg(
            F.min_by(F.struct(*trades.columns), "seq").alias("_m")).select("_m.*") \
            .withColumn("trade_day", F.floor(F.col("trade_time") / 86_400_000).cast("long")).checkpoint()
        # Only the trade days present in this batch are read from the key set
        # (a partition filter); a batch spans few days however long the stream.
        days = [r[0] for r in firsts.select("trade_day").distinct().collect() if r[0] is not None]
        here = F.col("trade_day").isin(days)
        if not firsts.where("trade_id is null or trade_day is null").isEmpty():
            # Trades without an id count as one per pair, whatever their day.
            here = here | F.col("trade_id").isNull() | F.col("trade_day").isNull()
        seen = self._read("seen", SEEN).where((F.col("epoch") < epoch) & here).alias("s")
        cond = [F.col(f"f.{k}").eqNullSafe(F.col(f"s.{k}")) for k in ("symbol", "trade_id")]
        new = firsts.alias("f").join(seen, cond, "left_anti").select("f.*")
        new = new.withColumns({
            "_price": decimal_text_to_double("price"),
            "_qty": decimal_text_to_double("qty"),
            "_start": bucket_start_ms("trade_time", self.interval),
        }).checkpoint()

        priced = new.where(F.col("_price") > 0)
        on_time = F.col("wm_before").isNull() | (F.col("_start") + self.step_ms > F.col("wm_before"))
        counted = priced.where(on_time)
        missed = priced.where(~on_time)
        late = missed.select(
            "symbol", "trade_id", epoch_ms_to_timestamp("trade_time").alias("trade_time"),
            "received_at", epoch_ms_to_timestamp("_start").alias("window_start"))

        carried = self._epoch_rows("open", OPEN_STATE, prior_epoch)
        merged = joined_candles(carried.unionByName(partial_candles(counted)))

        # Over all messages: trades without an id share one first arrival, but each moves the clock.
        batch_max = trades.agg(F.max("trade_time")).first()[0]
        new_max = max([v for v in (prior_max, batch_max) if v is not None], default=None)
        wm_after = None if new_max is None else new_max - self.lateness_ms
        closes = (F.col("start_ms") + self.step_ms <= F.lit(wm_after)) if wm_after is not None else F.lit(False)

        emitted = self._as_candles(merged.where(closes))
        self._write(emitted, "candles", epoch)
        self._write(late, "late", epoch)
        self._write(merged.where(~closes), "open", epoch)
        if self.keep_corrected:
            self._correct(merged.where(closes), partial_candles(missed), epoch)
        emitted_now = self._epoch_rows("candles", CANDLE, epoch).drop("window_end")
        previous = self._epoch_rows("lookback", LOOKBACK, prior_epoch).drop("rank")
        w = Window.partitionBy("symbol").orderBy(F.desc("window_start"))
        lookback = previous.unionByName(emitted_now).withColumn("rank", F.row_number().over(w)) \
            .where(F.col("rank") <= self.max_lookback)
        self._write(lookback.select(*LOOKBACK.fieldNames()), "lookback", epoch)
        keys = new.select("symbol", "trade_id", "trade_day", F.lit(epoch).cast("long").alias("epoch"))
        keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("trade_day", "epoch").parquet(self._path("seen"))
        # The clock is written last: it marks the batch as complete.
        self._write(self.spark.createDataFrame([(new_max,)], "max_ms long"), "clock", epoch)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Run the job over a stream of trade messages; progress lives in ``checkpoint``."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
