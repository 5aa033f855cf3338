"""Data-quality checks.

A check is a function from a DataFrame to its failing rows; it passes when
it returns none.  :func:`quality_report` runs the declared checks of every
layer and counts failures with one aggregation pass per table (plus one
grouped pass per uniqueness check), never collecting rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIQUE = "unique"
NOT_NULL = "not_null"
POSITIVE = "positive_value"


def check_unique(df: DataFrame, column: str, within: str = "symbol") -> DataFrame:
    """Every non-NULL ``column`` value occurring more than once within a ``within`` group, with its count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(within, column).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def _exploded(df: DataFrame, keep: list[str], labels: list[Column]) -> DataFrame:
    hits = F.filter(F.array(*labels), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(hits).alias("_hit"))


def check_not_null(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, declared column) that is NULL, naming the column."""
    labels = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    return _exploded(df, keep, labels).withColumnRenamed("_hit", "column_name")


def check_positive(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, checked column) whose value is zero or negative; NULL passes."""
    labels = [F.when(F.col(c) <= 0, F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).cast("double").alias("value")))
              for c in columns]
    return _exploded(df, keep, labels).select(*keep, "_hit.column_name", "_hit.value")


@dataclass(frozen=True)
class Check:
    dataset: str
    column: str
    check: str


def declared_checks(unique: list[str], not_null: list[str], positive: list[str],
                    dataset: str) -> list[Check]:
    return ([Check(dataset, c, UNIQUE) for c in unique]
            + [Check(dataset, c, NOT_NULL) for c in not_null]
            + [Check(dataset, c, POSITIVE) for c in positive])


# The declared checks of each warehouse layer.
TRADES_CHECKS = declared_checks(["id"], ["id"], [], "trades")
STG_TRADES_CHECKS = declared_checks(
    ["id"], ["id", "price", "qty", "traded_at", "tick_volume", "partition_date"],
    ["price", "qty", "tick_volume"], "stg_trades")
HOURLY_CHECKS = declared_checks(
    ["trading_hour"],
    ["trading_hour", "open", "high", "low", "close", "volume", "trade_count"],
    ["volume", "trade_count"], "hourly_ohlcv")
MINUTE_CHECKS = declared_checks(
    ["trading_minute"],
    ["trading_minute", "open", "high", "low", "close", "volume", "trade_count"],
    ["volume", "trade_count"], "minute_ohlcv")


def _report_rows(checks: list[Check], counts: DataFrame, names: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(c.dataset).alias("dataset"), F.lit(c.column).alias("column_name"),
                     F.lit(c.check).alias("check_name"), F.col(n).cast("long").alias("failures"))
            for c, n in zip(checks, names)]
    return counts.select(F.inline(F.array(*rows)))


def run_checks(df: DataFrame, checks: list[Check], within: str = "symbol") -> DataFrame:
    """Failure counts of ``checks`` over one table, one row per check."""
    row_checks = [c for c in checks if c.check != UNIQUE]
    parts = []
    if row_checks:
        exprs, names = [], []
        for i, c in enumerate(row_checks):
            cond = F.col(c.column).isNull() if c.check == NOT_NULL else (F.col(c.column) <= 0)
            exprs.append(F.count_if(cond).alias(f"_c{i}"))
            names.append(f"_c{i}")
        parts.append(_report_rows(row_checks, df.agg(*exprs), names))
    for c in checks:
        if c.check == UNIQUE:
            n = check_unique(df, c.column, within).agg(F.count(F.lit(1)).alias("_u"))
            parts.append(_report_rows([c], n, ["_u"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _condition(check: Check, col: Column) -> Column:
    return col.isNull() if check.check == NOT_NULL else (col <= 0)


def layered_checks(base: DataFrame, base_checks: list[Check], derived: dict[str, Column],
                   keep: Column, derived_checks: list[Check], within: str = "symbol") -> DataFrame:
    """Checks of a table and of a layer derived from it (rows where ``keep``, columns ``derived``).

    Both layers are counted in one aggregation pass, and every uniqueness
    check in one grouped pass, instead of one scan per layer and check.  A
    derived uniqueness column must be the base column of the same name.
    """
    cols = {f"b_{c}": F.col(c) for c in {c.column for c in base_checks}}
    cols.update({f"d_{c}": derived[c] for c in {c.column for c in derived_checks}})
    df = base.select(F.col(within).alias("_g"), keep.alias("_keep"),
                     *[e.alias(n) for n, e in cols.items()])
    row_base = [c for c in base_checks if c.check != UNIQUE]
    row_derived = [c for c in derived_checks if c.check != UNIQUE]
    exprs = ([F.count_if(_condition(c, F.col(f"b_{c.column}"))) for c in row_base]
             + [F.count_if(F.col("_keep") & _condition(c, F.col(f"d_{c.column}"))) for c in row_derived])
    names = [f"_c{i}" for i in range(len(exprs))]
    parts = [_report_rows(row_base + row_derived, df.agg(*[e.alias(n) for e, n in zip(exprs, names)]), names)]
    uniq_base = [c for c in base_checks if c.check == UNIQUE]
    uniq_derived = [c for c in derived_checks if c.check == UNIQUE]
    for c in uniq_derived:
        if c.column not in {u.column for u in uniq_base}:
            raise ValueError(f"derived uniqueness column {c.column} is not checked on the base table")
    for column in sorted({c.column for c in uniq_base}):
        key = F.col(f"b_{column}")
        groups = df.where(key.isNotNull()).groupBy("_g", key.alias("_k")).agg(
            F.count(F.lit(1)).alias("_n"), F.count_if("_keep").alias("_nd"))
        checks = [c for c in uniq_base if c.column == column] + [c for c in uniq_derived if c.column == column]
        counts = [F.count_if(F.col("_n") > 1).alias("_u0")] + \
                 [F.count_if(F.col("_nd") > 1).alias(f"_u{i + 1}") for i in range(len(checks) - 1)]
        parts.append(_report_rows(checks, groups.agg(*counts), [f"_u{i}" for i in range(len(checks))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(trades: DataFrame, stg_trades: DataFrame, hourly: DataFrame,
                   minute: DataFrame) -> DataFrame:
    """All 32 declared checks with their failure counts and verdicts."""
    report = (run_checks(trades, TRADES_CHECKS)
              .unionByName(run_checks(stg_trades, STG_TRADES_CHECKS))
              .unionByName(run_checks(hourly, HOURLY_CHECKS))
              .unionByName(run_checks(minute, MINUTE_CHECKS)))
    return report.withColumn("passed", F.col("failures") == 0)


def warehouse_report(loaded: DataFrame, hourly: DataFrame, minute: DataFrame) -> DataFrame:
    """All 32 declared checks, with the loaded and staged trades checked in shared passes."""
    from tickflow.operators.trades import positive_price, staging_columns

    trade_layers = layered_checks(loaded, TRADES_CHECKS, staging_columns(), positive_price(),
                                  STG_TRADES_CHECKS)
    report = (trade_layers.unionByName(run_checks(hourly, HOURLY_CHECKS))
              .unionByName(run_checks(minute, MINUTE_CHECKS)))
    return report.withColumn("passed", F.col("failures") == 0)


_STG = r"""(SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol, id, price, qty,
         time AS traded_at, tick_volume,
         make_date(CAST(regexp_extract(filename, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$', 1) AS INTEGER),
                   CAST(regexp_extract(filename, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$', 2) AS INTEGER),
                   CAST(regexp_extract(filename, '/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+_trades\.csv$', 3) AS INTEGER))
           AS partition_date
     FROM lake_trades WHERE price > 0)"""

# Reference SQL: repeated trade ids within a pair among all lake lines.
CHECK_UNIQUE_SQL = r"""
SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol, id, CAST(count(*) AS BIGINT) AS n
FROM lake_trades WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

# Reference SQL: staged rows with a NULL in a declared not-null column.
CHECK_NOT_NULL_SQL = f"""
SELECT symbol, id, traded_at, column_name FROM (
  SELECT symbol, id, traded_at, unnest([
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN price IS NULL THEN 'price' END,
    CASE WHEN qty IS NULL THEN 'qty' END, CASE WHEN traded_at IS NULL THEN 'traded_at' END,
    CASE WHEN tick_volume IS NULL THEN 'tick_volume' END,
    CASE WHEN partition_date IS NULL THEN 'partition_date' END]) AS column_name
  FROM {_STG})
WHERE column_name IS NOT NULL
"""

# Reference SQL: staged rows with a zero or negative price, quantity or notional.
CHECK_POSITIVE_SQL = f"""
SELECT symbol, id, 'price' AS column_name, price AS value FROM {_STG} WHERE price <= 0
UNION ALL SELECT symbol, id, 'qty', qty FROM {_STG} WHERE qty <= 0
UNION ALL SELECT symbol, id, 'tick_volume', tick_volume FROM {_STG} WHERE tick_volume <= 0
"""
