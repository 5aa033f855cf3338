"""Pipeline settings that are not per pair."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StorageSettings:
    """Where and how trades are stored.

    ``partition_by`` are the lake's partition keys, one folder level each, in
    order; ``path_base`` is the folder prefix of the daily-file layout.
    """

    partition_by: list[str] = field(default_factory=lambda: ["year", "month", "day", "symbol"])
    path_base: str = "raw/trades"


@dataclass(frozen=True)
class StreamSettings:
    """Live trade stream: candle interval, allowed lateness and lookback depth."""

    candlestick_interval: str = "1m"
    watermark_ms: int = 2 * 60 * 1000
    max_lookback: int = 1000


STORAGE = StorageSettings()
STREAM = StreamSettings()
