"""Symbols and lake paths.

A lake file lives at ``<base>/YYYY/MM/DD/<lower-case pair>_trades.csv``.  The
date parts are matched at the end of the path, so numeric folders earlier in
the base (``backfill/2023/``) never shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month, day folders and the file-name pair at the end of a lake path.
LAKE_PATH_PATTERN = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)_trades\.csv$"
# The pair part of a lake file name.
LAKE_NAME_PATTERN = r"([^/]+)_trades\.csv$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(symbol: Column | str) -> Column:
    """Trim surrounding white space (spaces, tabs, newlines) and upper-case."""
    return F.upper(F.regexp_replace(_col(symbol), r"^\s+|\s+$", ""))


def request_symbol(symbol: Column | str) -> Column:
    """Pair as the exchange takes it in requests: ``KRO-USDK`` -> ``KROUSDK``."""
    return F.replace(_col(symbol), F.lit("-"), F.lit(""))


def path_symbol(symbol: Column | str) -> Column:
    """Pair as it appears in lake file names: ``KRO-USDK`` -> ``kro-usdk``."""
    return F.lower(_col(symbol))


_SUFFIX = "_trades.csv"


def _file_name(filename: Column) -> Column:
    return F.substring_index(filename, "/", -1)


def _pair_part(name: Column) -> Column:
    """``<pair>`` of ``<pair>_trades.csv``; NULL when the name has another form."""
    n = F.length(name) - F.lit(len(_SUFFIX))
    return F.when(name.endswith(_SUFFIX) & (n > 0), F.substring(name, F.lit(1), n))


def symbol_from_filename(filename: Column | str) -> Column:
    """Upper-cased pair from a lake file name; NULL when the name does not fit.

    Equivalent to ``LAKE_NAME_PATTERN`` but built from cheap string cuts, so
    no regular expression scans the whole path of every row.
    """
    return F.upper(_pair_part(_file_name(_col(filename))))


def path_date_parts(filename: Column | str) -> dict[str, Column]:
    """Integer year, month and day of a lake path; NULLs when the path does not match.

    Equivalent to ``LAKE_PATH_PATTERN``: the last four path segments must be
    ``YYYY``, ``MM``, ``DD`` and ``<pair>_trades.csv``, after at least one
    earlier segment.  Only those short segments are matched.
    """
    c = _col(filename)
    tail = F.substring_index(c, "/", -4)
    seg = F.split(tail, "/")
    y, m, d = (F.try_element_at(seg, F.lit(i)) for i in (1, 2, 3))
    ok = ((F.length(c) > F.length(tail)) & (F.size(seg) == 4)
          & y.rlike("^[0-9]{4}$") & m.rlike("^[0-9]{2}$") & d.rlike("^[0-9]{2}$")
          & _pair_part(F.try_element_at(seg, F.lit(4))).isNotNull())
    return {"year": F.when(ok, y).cast("int"), "month": F.when(ok, m).cast("int"),
            "day": F.when(ok, d).cast("int")}


def make_date_or_null(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date from parts; NULL when a part is NULL or the parts form no real date."""
    y, m, d = _col(year), _col(month), _col(day)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def partition_path(base: str, year: Column | str, month: Column | str, day: Column | str,
                   symbol: Column | str) -> Column:
    """``base/YYYY/MM/DD/<lower-case pair>_trades.csv``; NULL if a part is NULL."""
    y, m, d, s = _col(year), _col(month), _col(day), _col(symbol)
    path = F.format_string("%s/%04d/%02d/%02d/%s_trades.csv", F.lit(base), y, m, d, F.lower(s))
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull() & s.isNotNull(), path)
