"""Parsers that turn scraped measure text into typed values.

The rules delete characters rather than search for a number, because that is
how the listing warehouse defines its measures: ``1,836 kg`` is 1836,
``12.7 kW`` is 12 and ``200-250 mi`` is 200250.  Malformed or overflowing
values become NULL (``try_cast``), so one bad cell never fails a large job;
pass ``strict=True`` to turn those cases into errors instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargegrid.functions.text import _col

_NOT_NUMERIC = r"[^0-9.]"
_PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _to(c: Column, type_name: str, strict: bool) -> Column:
    return c.cast(type_name) if strict else c.try_cast(type_name)


def _leading_int(text: Column, strict: bool) -> Column:
    digits = F.nullif(F.regexp_extract(text, r"^[0-9]+", 0), F.lit(""))
    return _to(digits, "int", strict)


def parse_int_measure(c, strict: bool = False) -> Column:
    """Delete all but digits and '.', then the leading digits as an int; a fraction is an error when ``strict``."""
    kept = F.nullif(F.regexp_replace(_col(c), _NOT_NUMERIC, ""), F.lit(""))
    return kept.cast("int") if strict else _leading_int(kept, strict=False)


def parse_decimal_measure(c, precision: int, scale: int, strict: bool = False) -> Column:
    """Delete all but digits and '.', then a decimal rounded half up to ``scale``."""
    kept = F.nullif(F.regexp_replace(_col(c), _NOT_NUMERIC, ""), F.lit(""))
    return _to(kept, f"decimal({precision},{scale})", strict)


def parse_price(c, strict: bool = False) -> Column:
    """Default price parser: drop '£', ',', ' ' and '*', then the leading digits."""
    kept = F.nullif(F.translate(_col(c), "£, *", ""), F.lit(""))
    return _leading_int(kept, strict)


def parse_price_digits(c, strict: bool = False) -> Column:
    """Alternative price parser: keep every ASCII digit ('£39,990.50' is 3999050)."""
    kept = F.nullif(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit(""))
    return _to(kept, "int", strict)


def parse_seat(c, strict: bool = False) -> Column:
    """A plain decimal number rounded half up to an int ('5.0' 5, '4.5' 5, '5 seats' NULL)."""
    c = _col(c)
    number = _to(c, "decimal(38,0)", strict)
    return F.when(c.rlike(_PLAIN_NUMBER), _to(number, "int", strict))


def parse_measure(c, kind, price_parser: str = "default", strict: bool = False) -> Column:
    """Dispatch on a measure kind: "int", "price" or a (precision, scale) pair."""
    if kind == "int":
        return parse_int_measure(c, strict)
    if kind == "price":
        return parse_price_digits(c, strict) if price_parser == "digits" else parse_price(c, strict)
    precision, scale = kind
    return parse_decimal_measure(c, precision, scale, strict)
