"""Numeric expressions for wire trades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as exchanges write it: optional sign, digits with
# an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(text: Column | str) -> Column:
    """Decimal text to DOUBLE. NULL stays NULL; anything that is not a number fails the job.

    ``NaN`` and ``Infinity`` are not decimal numbers, so they fail too and
    never reach the output.
    """
    c = _col(text)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c.rlike(DECIMAL_TEXT), F.trim(c).cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("not a decimal number: "), c)).cast("double"))
    )


def tick_volume(price: Column | str, qty: Column | str) -> Column:
    """Notional value in the quote currency: price times quantity."""
    return _col(price) * _col(qty)


def tick_direction(is_buyer_maker: Column | str) -> Column:
    """Taker side: -1 when the buyer was the maker, 1 when not, NULL when unknown."""
    c = _col(is_buyer_maker)
    return F.when(c, F.lit(-1)).when(~c, F.lit(1)).cast("int")
