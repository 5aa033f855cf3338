"""The trade lake: Parquet partitioned by year, month, day and pair.

Every rewrite is first staged as a complete new copy of the partitions it
changes.  A record of the staged copy is kept with the lake while the copy is
swapped in with a dynamic partition overwrite.  If the swap is stopped midway,
the next write (or :meth:`TradeLake.recover`) finds the record and swaps the
same copy in again, so a write takes effect whole or not at all.  Partitions
that do not change are never rewritten.  A lake has one writer at a time.

An index of key ranges, one row a partition, lies beside the data.  A merge
reads only the partitions whose range may hold its keys.

Two ways to apply collected batches:

* :meth:`TradeLake.replace` -- each batch replaces the whole content of the
  day-and-pair partitions it touches (replace mode);
* :meth:`TradeLake.merge`   -- an upsert on (symbol, id): the row of the
  highest batch wins, older trades that no batch repeats are kept.  Merging
  the same batches again changes nothing, in any order.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.paths import path_date_parts, symbol_from_filename
from tickflow.functions.time import utc_date
from tickflow.schemas import LAKE_PARTITIONS, LAKE_STORED, TRADE_COLUMNS
from tickflow.session import run_dir

#: Names inside a lake's folder that Spark does not read as data.
SWAP_RECORD = "_swap"
KEY_RANGES = "_ranges"

STORED_COLUMNS = [f.name for f in LAKE_STORED.fields]
KEY = ["symbol", "id"]

#: A join may send a table of up to so many stored rows to every task; larger ones are shuffled.
FEW_ROWS = 100_000


def with_trade_date_partitions(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add year, month and day of the UTC trade date."""
    d = utc_date(time_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def lines_as_lake_rows(lines: DataFrame) -> DataFrame:
    """Lake-file lines as lake rows: pair and date from the file path, direction as INT."""
    parts = path_date_parts("filename")
    return lines.select(
        *[c for c in TRADE_COLUMNS if c != "tick_direction"],
        F.col("tick_direction").cast("int").alias("tick_direction"),
        F.lit(None).cast("long").alias("batch_id"),
        parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
        symbol_from_filename("filename").alias("symbol"),
    )


def batch_rows_as_lake_rows(processed: DataFrame) -> DataFrame:
    """Processed batch trades as lake rows in the partition of their UTC trade date."""
    p = with_trade_date_partitions(processed)
    return p.select(*STORED_COLUMNS, *([] if "pos" not in p.columns else ["pos"]))


def matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys``, where missing values equal each other."""
    a, b = rows.alias("a"), keys.alias("b")
    return a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys.columns], how)


def few_or_shuffled(stored: DataFrame) -> DataFrame:
    """Have joins shuffle a stored table of many rows.

    Keys pack so well that their files look small enough for a broadcast, which
    would then gather all of them in the driver's memory.
    """
    return stored if stored.count() <= FEW_ROWS else stored.hint("merge")


class TradeLake:
    """A partitioned Parquet store at ``path``, keyed by ``key``.

    With the defaults it is the trade lake (processed trades keyed by
    (symbol, id), partitioned by year, month, day and pair); other schemas,
    keys and partition columns serve the quarantine and the candle stores.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: list[str] | None = None,
                 schema: T.StructType = LAKE_STORED, key: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by or LAKE_PARTITIONS)
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.key = list(key or KEY)

    # ------------------------------------------------------------ reading

    def _rows_at(self, path: str) -> DataFrame | None:
        """The partitioned rows at a path, or None if nothing was written there.

        Folders are named down to the last partition column but one.  Spark then lists
        them all in one job; from the top it starts a job for every day with many pairs.
        """
        above = [f"{k}=*" for k in self.partition_by[:-1]]
        for folders in (["/".join([path, *above])] if above else []) + [path]:
            try:
                return self.spark.read.schema(self.schema).option("basePath", path).parquet(folders)
            except AnalysisException as e:
                if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                    raise
        return None

    def exists(self) -> bool:
        """Whether anything was written at the lake's path yet."""
        return self._rows_at(self.path) is not None

    def read(self) -> DataFrame:
        """Every stored row; an empty table if nothing was written yet."""
        found = self._rows_at(self.path)
        return self.spark.createDataFrame([], self.schema) if found is None else found

    def read_range(self, symbols: list[str], start: tuple[int, int, int],
                   end: tuple[int, int, int]) -> DataFrame:
        """Rows of ``symbols`` whose partition date lies in ``[start, end]`` (inclusive).

        The predicate uses partition columns only, so only matching folders are listed and read.
        """
        lo = start[0] * 10000 + start[1] * 100 + start[2]
        hi = end[0] * 10000 + end[1] * 100 + end[2]
        ymd = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
        return self.read().where(F.col("symbol").isin(symbols) & ymd.between(lo, hi))

    # ------------------------------------------------------------ writing

    def _prepare(self, df: DataFrame) -> DataFrame:
        # Rebalance on the partition keys: adaptive execution merges small
        # partitions and splits a hot day-and-pair over several files.
        return df.select(*self.columns).hint("rebalance", *self.partition_by)

    def write_all(self, rows: DataFrame) -> None:
        """Replace the whole lake with ``rows``."""
        if self.exists():
            self.recover()
            partitions = self.read().select(*self.partition_by)
            self._swap_in(rows, partitions.unionByName(rows.select(*self.partition_by)))
            return
        self._prepare(rows).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(*self.partition_by).parquet(self.path)

    def import_lines(self, lines: DataFrame) -> None:
        """Create the lake from daily-file lines, each in the partition of its file path."""
        self.write_all(lines_as_lake_rows(lines))

    def _staging_path(self) -> str:
        return f"{run_dir(self.spark, 'lake-staging')}/{uuid.uuid4().hex[:8]}"

    def _stage(self, df: DataFrame, path: str) -> DataFrame:
        """Write a table to a few files, whatever the number of partitions, and read it back."""
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def partition_list(self, df: DataFrame) -> list[tuple]:
        """Distinct partition values of ``df``: at most one per partition a batch touches."""
        return [tuple(r) for r in df.select(*self.partition_by).distinct().collect()]

    def in_partitions(self, partitions: list[tuple]) -> Column:
        """A predicate on partition columns only, so it prunes folders when listing files."""
        if not partitions:
            return F.lit(False)
        key = F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000"))
                                      for k in self.partition_by])
        return key.isin(["\u0001".join("\u0000" if v is None else str(v) for v in p)
                         for p in partitions])

    def _partition_frame(self, partitions: list[tuple]) -> DataFrame:
        schema = T.StructType([self.schema[k] for k in self.partition_by])
        return self.spark.createDataFrame(partitions, schema)

    def _folder(self, row) -> str:
        def value(v):
            return "__HIVE_DEFAULT_PARTITION__" if v is None else str(v)
        return "/".join(f"{k}={value(row[k])}" for k in self.partition_by)

    # -------------------------------------------------------- swapping partitions

    def _hidden(self, name: str, schema: T.StructType | str) -> DataFrame | None:
        """A table that lies beside the data, or None if there is none."""
        try:
            return self.spark.read.schema(schema).json(f"{self.path}/{name}")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise

    def _record(self, staged: str, state: str) -> None:
        """Note a staged copy as open or done.

        If this is stopped between removing the old record and writing the new one,
        no record is left: then either nothing was swapped yet, or all of it.
        """
        row = self.spark.createDataFrame([(staged, state)], "staged string, state string")
        row.coalesce(1).write.mode("overwrite").json(f"{self.path}/{SWAP_RECORD}")

    def recover(self) -> bool:
        """Finish a swap that was stopped midway; returns whether there was one."""
        found = self._hidden(SWAP_RECORD, "staged string, state string")
        last = found.first() if found is not None else None
        if last is None or last.state != "open":
            return False
        self._apply(last.staged)
        return True

    def _swap_in(self, new_content: DataFrame, touched: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
        """Stage ``new_content`` and ``touched`` completely, then overwrite exactly the touched partitions.

        ``ranges`` are the lake's key ranges, if they are known.  Returns the staged list
        of touched partitions.
        """
        base = self._staging_path()
        touched = self._stage(touched.select(*self.partition_by).distinct(), f"{base}/touched")
        staged = self._stage(new_content.select(*self.columns), f"{base}/rows")
        others = matching(self.key_ranges() if ranges is None else ranges, touched, "left_anti")
        self._stage(others.unionByName(self._ranges_of(staged)), f"{base}/ranges")
        self._record(base, "open")
        self._apply(base)
        return touched

    def _apply(self, base: str) -> None:
        """Bring the staged copy at ``base`` into the lake; doing so again changes nothing."""
        touched = self.spark.read.schema(T.StructType([self.schema[k] for k in self.partition_by])).parquet(f"{base}/touched")
        staged = self.spark.read.schema(self.schema).parquet(f"{base}/rows")
        # Partitions left with no rows would be skipped by a dynamic overwrite;
        # each is overwritten with an empty write instead.  There are at most
        # as many as partitions touched by the batches.
        emptied = matching(touched, staged.select(*self.partition_by).distinct(), "left_anti")
        # Tasks move their own files to the folder from which whole partitions are swapped in.
        self._prepare(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2") \
            .partitionBy(*self.partition_by).parquet(self.path)
        data_schema = T.StructType([f for f in self.schema.fields if f.name not in self.partition_by])
        for row in emptied.toLocalIterator():
            self.spark.createDataFrame([], data_schema).write.mode("overwrite") \
                .parquet(f"{self.path}/{self._folder(row)}")
        ranges = self.spark.read.schema(self._range_schema()).parquet(f"{base}/ranges")
        ranges.coalesce(1).write.mode("overwrite").json(f"{self.path}/{KEY_RANGES}")
        self._record(base, "done")

    # -------------------------------------------------------- finding keys

    def _range_schema(self) -> T.StructType:
        last = self.schema[self.key[-1]].dataType
        return T.StructType([*[self.schema[k] for k in self.partition_by], T.StructField("low", last),
                             T.StructField("high", last), T.StructField("nulls", T.BooleanType())])

    def _ranges_of(self, rows: DataFrame) -> DataFrame:
        last = F.col(self.key[-1])
        return rows.groupBy(*self.partition_by).agg(
            F.min(last).alias("low"), F.max(last).alias("high"), F.max(last.isNull()).alias("nulls"))

    def key_ranges(self) -> DataFrame:
        """Lowest and highest value of the key's last column in each partition, and whether it has nulls.

        Read from the lake's index, or from the key column itself while there is none.
        """
        found = self._hidden(KEY_RANGES, self._range_schema())
        return self._ranges_of(self.read()) if found is None else found

    def partitions_for(self, rows: DataFrame, ranges: DataFrame | None = None) -> list[tuple]:
        """The partitions that may hold the keys of ``rows``, by the index of key ranges."""
        held, asked = (self.key_ranges() if ranges is None else ranges).alias("h"), self._ranges_of(rows).alias("a")
        same = [F.col(f"h.{k}").eqNullSafe(F.col(f"a.{k}")) for k in self.partition_by if k in self.key]
        overlap = (F.col("h.low") <= F.col("a.high")) & (F.col("a.low") <= F.col("h.high"))
        meet = F.coalesce(overlap, F.lit(False)) | (F.col("h.nulls") & F.col("a.nulls"))
        condition = meet
        for part in same:
            condition = part & condition
        return self.partition_list(held.join(asked, condition, "left_semi"))

    def replace(self, batch_rows: DataFrame, version: str = "batch_id") -> DataFrame:
        """Each partition touched by a batch gets exactly the rows of the highest batch touching it.

        Returns the touched partitions.
        """
        self.recover()
        top = batch_rows.groupBy(*self.partition_by).agg(F.max(version).alias(version))
        winners = matching(batch_rows, top, "left_semi")
        return self._swap_in(winners.select(*self.columns), top.select(*self.partition_by))

    def merge(self, batch_rows: DataFrame, version: str | None = "batch_id",
              tie_break: str | None = "pos", changed_days: str | None = None) -> DataFrame:
        """Upsert ``batch_rows`` on the lake key; returns the partitions rewritten.

        With a ``version`` column the row of the highest version wins, among
        the incoming rows and the batch rows already stored, so batches may
        arrive in any order and more than once.  Without one, incoming rows
        replace stored rows of the same key.  Rows that are stored already change
        nothing, so merging again rewrites no partition.  A missing key value is
        a value like any other.  With ``changed_days`` (a path), the (symbol,
        trade_date) pairs that the batch and the rows it meets belong to are
        written there, on a repeated merge too.
        """
        order_cols = [c for c in (version, tie_break) if c and c in batch_rows.columns]
        value = F.struct(*self.columns)
        if order_cols:
            incoming = batch_rows.groupBy(*self.key).agg(
                F.max_by(value, F.struct(*order_cols)).alias("_r")).select("_r.*")
        else:
            incoming = batch_rows.select(*self.columns).dropDuplicates(self.key)
        lake = self._rows_at(self.path)
        if lake is None:
            # Nothing stored yet: the deduplicated batch is the whole new lake.
            self.write_all(incoming)
            if changed_days is not None:
                self._stage(incoming.select("symbol", utc_date("time").alias("trade_date")).distinct(),
                            changed_days)
            return self.read().select(*self.partition_by).distinct()
        if self.recover():
            lake = self.read()
        # The batch side is small next to the lake and feeds several steps, so
        # it is materialised once: incoming rows and the lake rows they match.
        # Only partitions that may hold the batch's keys are searched, and only
        # the partitions that change are read again for the rewrite.
        base = self._staging_path()
        incoming = few_or_shuffled(self._stage(incoming, f"{base}/incoming"))
        ranges = self._stage(self.key_ranges(), f"{base}/key-ranges")
        search = lake.where(self.in_partitions(self.partitions_for(incoming, ranges)))
        matched = few_or_shuffled(
            self._stage(matching(search, incoming.select(*self.key), "left_semi"), f"{base}/matched"))
        if version:
            newest = matched.groupBy(*self.key).agg(F.max(version).alias("_stored"))
            i, m = incoming.alias("i"), newest.alias("m")
            same = [F.col(f"i.{k}").eqNullSafe(F.col(f"m.{k}")) for k in self.key]
            winners = i.join(m, [*same, F.col("m._stored") >= F.col(f"i.{version}")], "left_anti")
        else:
            winners = matching(incoming, matched.select(*self.columns), "left_anti")
        winners = few_or_shuffled(self._stage(winners, f"{base}/winners"))
        if changed_days is not None:
            days = incoming.select("symbol", utc_date("time").alias("trade_date")).unionByName(
                matched.select("symbol", utc_date("time").alias("trade_date"))).distinct()
            self._stage(days, changed_days)
        keys = winners.select(*self.key)
        left = matching(matched, keys, "left_semi")
        touched = self.partition_list(
            winners.select(*self.partition_by).unionByName(left.select(*self.partition_by)))
        if not touched:
            return self._partition_frame([])
        kept = matching(lake.where(self.in_partitions(touched)), keys, "left_anti")
        return self._swap_in(kept.unionByName(winners.select(*self.columns)),
                             self._partition_frame(touched), ranges)

    def replace_groups(self, rows: DataFrame, groups: DataFrame) -> DataFrame:
        """Replace every stored row of the given groups with ``rows``.

        ``groups`` holds the partition columns plus any finer grouping columns;
        stored rows of other groups in the same partitions are kept.
        """
        self.recover()
        group_cols = groups.columns
        touched = self.partition_list(groups)
        kept = matching(self.read().where(self.in_partitions(touched)), groups.select(*group_cols), "left_anti")
        return self._swap_in(kept.unionByName(rows.select(*self.columns)), self._partition_frame(touched))

    def compact(self) -> None:
        """Keep one row per key, dropping repeated lines.

        Only partitions that hold a repeated key are rewritten, and each is
        replaced only once its new files are complete.
        """
        self.recover()
        lake = self.read()
        repeated = lake.groupBy(*self.key).count().where("count > 1").select(*self.key)
        touched = self.partition_list(matching(lake, repeated, "left_semi"))
        if touched:
            rows = lake.where(self.in_partitions(touched)).dropDuplicates(self.key)
            self._swap_in(rows, self._partition_frame(touched))
