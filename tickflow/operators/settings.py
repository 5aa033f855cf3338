"""Per-pair collection settings.

Settings are written by hand: a pair may be spelt with other case or
surrounding white space, listed twice, or leave values out.  A NULL means
"not given" and takes the default; a given value wins, ``false`` included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.paths import normalize_symbol, path_symbol, request_symbol

# Collection defaults: enabled, trades per request, seconds between collections.
DEFAULT_ENABLED = True
DEFAULT_LIMIT = 1000
DEFAULT_COLLECTION_FREQUENCY = 60
# Backfill defaults: enabled, trades per batch, rate-limit decay.
DEFAULT_BACKFILL_ENABLED = True
DEFAULT_BACKFILL_BATCHSIZE = 1000
DEFAULT_BACKFILL_RATE_LIMIT_DECAY = 1.0


def merged_backfill(backfill: str = "backfill"):
    """The backfill struct with each field's default filled in; never NULL."""
    b = F.col(backfill)
    return F.struct(
        F.coalesce(b["enabled"], F.lit(DEFAULT_BACKFILL_ENABLED)).alias("enabled"),
        F.coalesce(b["batchsize"], F.lit(DEFAULT_BACKFILL_BATCHSIZE)).cast("int").alias("batchsize"),
        F.coalesce(b["rate_limit_decay"], F.lit(DEFAULT_BACKFILL_RATE_LIMIT_DECAY)).cast("double")
        .alias("rate_limit_decay"),
    )


def merge_backfill_settings(settings: DataFrame) -> DataFrame:
    """Each listing's backfill settings merged field by field over the defaults."""
    return settings.select(normalize_symbol("symbol").alias("symbol"),
                           merged_backfill().alias("backfill"))


def resolve_settings(settings: DataFrame) -> DataFrame:
    """One row per listing with every value given or defaulted; listings are not merged."""
    return settings.select(
        normalize_symbol("symbol").alias("symbol"),
        F.coalesce("enabled", F.lit(DEFAULT_ENABLED)).alias("enabled"),
        F.coalesce("limit", F.lit(DEFAULT_LIMIT)).cast("int").alias("limit"),
        F.coalesce("collection_frequency", F.lit(DEFAULT_COLLECTION_FREQUENCY)).cast("int")
        .alias("collection_frequency"),
        merged_backfill().alias("backfill"),
    )


def enabled_pairs(settings: DataFrame) -> DataFrame:
    """Pairs with at least one listing that is enabled (given or by default)."""
    return (resolve_settings(settings).where("enabled")
            .select("symbol").distinct())


def backfill_pairs(settings: DataFrame) -> DataFrame:
    """Pairs to backfill with their batch size: enabled and backfill-enabled listings,
    the smallest batch size when several qualify."""
    r = resolve_settings(settings).where(F.col("enabled") & F.col("backfill.enabled"))
    return r.groupBy("symbol").agg(F.min("backfill.batchsize").alias("batchsize"))


def symbol_forms(settings: DataFrame) -> DataFrame:
    """Each configured pair with its request form (no dash) and path form (lower case)."""
    pairs = settings.select(normalize_symbol("symbol").alias("symbol")).distinct()
    return pairs.select("symbol", request_symbol("symbol").alias("request_symbol"),
                        path_symbol("symbol").alias("path_symbol"))


def enabled_symbol_trades(trades: DataFrame, settings: DataFrame) -> DataFrame:
    """Trades of enabled pairs only (disabled and unlisted pairs dropped).

    The pair list is tiny next to the trades, so the planner broadcasts it
    when its estimated size is under the broadcast threshold.
    """
    return trades.join(enabled_pairs(settings), "symbol", "left_semi")


_NORM = r"upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g'))"

# Reference SQL: configured pairs and their request and path forms.
SYMBOL_FORMS_SQL = f"""
SELECT DISTINCT {_NORM} AS symbol, replace({_NORM}, '-', '') AS request_symbol,
       lower({_NORM}) AS path_symbol
FROM symbol_settings
"""

# Reference SQL: each listing's settings with defaults filled in.
SYMBOL_SETTINGS_SQL = f"""
SELECT {_NORM} AS symbol, coalesce(enabled, true) AS enabled, CAST(coalesce("limit", 1000) AS INTEGER) AS "limit",
       CAST(coalesce(collection_frequency, 60) AS INTEGER) AS collection_frequency,
       struct_pack(enabled := coalesce(backfill.enabled, true),
                   batchsize := CAST(coalesce(backfill.batchsize, 1000) AS INTEGER),
                   rate_limit_decay := CAST(coalesce(backfill.rate_limit_decay, 1.0) AS DOUBLE)) AS backfill
FROM symbol_settings
"""

# Reference SQL: each listing's backfill settings merged over the defaults.
MERGE_BACKFILL_SETTINGS_SQL = f"""
SELECT {_NORM} AS symbol,
       struct_pack(enabled := coalesce(backfill.enabled, true),
                   batchsize := CAST(coalesce(backfill.batchsize, 1000) AS INTEGER),
                   rate_limit_decay := CAST(coalesce(backfill.rate_limit_decay, 1.0) AS DOUBLE)) AS backfill
FROM symbol_settings
"""

# Reference SQL: lake lines of enabled pairs.
ENABLED_SYMBOL_TRADES_SQL = rf"""
SELECT upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) AS symbol,
       id, price, qty, quoteQty, time, isBuyerMaker, isBestMatch, tick_volume, tick_direction, filename
FROM lake_trades
WHERE upper(regexp_extract(filename, '([^/]+)_trades\.csv$', 1)) IN (
  SELECT {_NORM} FROM symbol_settings WHERE coalesce(enabled, true))
"""
