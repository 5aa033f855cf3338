"""Sorts, ranks and top-k per pair.

Numbering every row of a pair is a global sort.  A window partitioned by
pair would put a hot pair in one task, so :func:`rank_within` range-
partitions on (pair, order keys, random salt) -- the salt spreads even a
group of identical rows over many tasks -- numbers rows inside each sorted
range, and adds the count of the pair's rows in earlier ranges, taken from
a small per-range count table.  The sorted, numbered rows are checkpointed
once, so both passes see the same ranges even after an executor is lost.

Top-k reports use ``dense_rank``/``row_number`` filters, which Spark plans as
``WindowGroupLimit``: each task keeps its own best k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_within(df: DataFrame, group: str, order: list[str], rank_col: str = "rank",
                seed: int = 7) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, 3, ... in ``order`` (ascending).

    Rows tied on every order key get consecutive numbers in arbitrary order,
    which only matters if they differ outside the key.
    """
    checkpoint_root(df.sparkSession)
    salted = df.withColumn("_salt", F.rand(seed))
    keys = [group, *order, "_salt"]
    ranged = salted.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Freeze the sorted, numbered rows once (reliable checkpoint): the counts
    # and the numbering must see the same ranges, salts and row ids.
    rows = ranged.withColumn("_row", F.monotonically_increasing_id()).checkpoint() \
                 .withColumn("_part", F.shiftright("_row", _ROW_BITS))
    counts = rows.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
                    .select(F.col("_part").alias("_opart"), F.col(group).alias("_ogroup"),
                            "_before", "_first")
    joined = rows.join(offsets, (rows["_part"] == offsets["_opart"])
                       & rows[group].eqNullSafe(offsets["_ogroup"]))
    return joined.withColumn(rank_col, F.col("_before") + (F.col("_row") - F.col("_first")) + 1) \
                 .drop("_salt", "_row", "_part", "_opart", "_ogroup", "_before", "_first")


def _distinct_top(df: DataFrame, group: list[str], key: list[str], order, n: int) -> DataFrame:
    """Rows of the ``n`` best distinct order keys of each group within each input partition, deduplicated.

    The limit runs per (group, input partition), so the shuffle after it
    spreads even a huge group of identical rows over the input partitions'
    tasks; copies then collapse in a partial aggregation before any shuffle
    on the group alone.
    """
    local = df.withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy(*group, "_part").orderBy(*order)
    top = local.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= n).drop("_dr", "_part")
    return top.dropDuplicates([*group, *key])


def latest_per_group(df: DataFrame, group: str, key: str, order_desc: list[str], n: int,
                     rank_col: str = "rank") -> DataFrame:
    """The ``n`` latest distinct ``key`` rows per ``group``, ranked 1 = latest.

    Repeated rows share a ``dense_rank``, so the limits count distinct trades.
    """
    order = [F.desc(c) for c in order_desc]
    distinct = _distinct_top(df, [group], [key], order, n)
    w = Window.partitionBy(group).orderBy(*order)
    return distinct.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def earliest_overall(df: DataFrame, key: list[str], order: list[str], n: int,
                     rank_col: str = "rank") -> DataFrame:
    """The ``n`` earliest distinct ``key`` rows of the whole table, ranked 1 = earliest."""
    distinct = _distinct_top(df, [], key, [F.col(c) for c in order], n)
    w = Window.orderBy(*order)
    return distinct.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


_LAKE = r"""(SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol, id, time, price
     FROM lake_trades)"""

# Reference SQL: every lake line numbered within its pair by (time, id).
SORT_TRADES_SQL = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY time, id) AS rank, id, time, price
FROM {_LAKE}
"""

# Reference SQL: each pair's latest 1,000 distinct trades, newest first.
LATEST_TRADES_SQL = f"""
SELECT * FROM (
  SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY time DESC, id DESC) AS rank, id, time, price
  FROM (SELECT DISTINCT ON (symbol, id) * FROM {_LAKE}))
WHERE rank <= 1000
"""

# Reference SQL: the five earliest distinct trades of the lake.
HEAD_TRADES_SQL = f"""
SELECT row_number() OVER (ORDER BY time, symbol, id) AS rank, symbol, id, time, price
FROM (SELECT DISTINCT ON (symbol, id) * FROM {_LAKE})
ORDER BY time, symbol, id
LIMIT 5
"""
