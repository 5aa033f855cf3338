"""Time expressions.

All of them work on instants (``TimestampType``) through epoch arithmetic, so
bucket edges and calendar dates are UTC whatever the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_DAY = 86_400_000

# Candle interval units and their length in seconds.
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def interval_seconds(interval: str) -> int:
    """Length in seconds of an interval such as ``1m``, ``15m``, ``4h`` or ``1d``."""
    match = re.fullmatch(r"\s*(\d+)\s*([smhd])\s*", interval)
    if not match or int(match.group(1)) <= 0:
        raise ValueError(f"unsupported candle interval: {interval!r}")
    return int(match.group(1)) * _UNIT_SECONDS[match.group(2)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to an instant; NULL stays NULL."""
    return F.timestamp_millis(_col(ms))


def bucket_start(ts: Column | str, interval: str) -> Column:
    """Start of the ``[start, start + interval)`` bucket holding ``ts``.

    Starts are whole multiples of the interval counted from the epoch, i.e.
    from UTC midnight for any interval that divides a day.
    """
    step = interval_seconds(interval) * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def bucket_start_ms(ms: Column | str, interval: str) -> Column:
    """Bucket start, as epoch milliseconds, of an epoch-millisecond time."""
    step = interval_seconds(interval) * 1000
    c = _col(ms)
    return c - F.pmod(c, F.lit(step))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_millis(_col(ts)) / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def span_ms(first: Column | str, last: Column | str) -> Column:
    """``last - first`` in milliseconds."""
    return F.unix_millis(_col(last)) - F.unix_millis(_col(first))
