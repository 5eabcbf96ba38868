"""Building blocks for the DuckDB SQL that states what each query returns.

The test-suite runs these statements in DuckDB over the same Parquet tables
and compares the results with the Spark plans.  They restate the rules in
plain SQL, with integer arithmetic for every rounding so that no engine's
decimal division is trusted.  Tables are referred to by name (registered as
views by the caller).
"""

from __future__ import annotations

import sys

from chargegrid.schemas import DRIVETRAIN_CODES, LISTING_COLUMNS, MEASURES, MISSING_VALUE_TOKENS, SEGMENT_NAMES


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _ws_class() -> str:
    chars = [cp for cp in range(sys.maxunicode + 1) if chr(cp).isspace()]
    return "[" + "".join(f"\\x{{{cp:x}}}" for cp in chars) + "]"


def clean(x: str) -> str:
    ws = _ws_class()
    tokens = ", ".join(_quote(t) for t in MISSING_VALUE_TOKENS)
    return (
        f"CASE WHEN {x} IS NULL OR {x} IN ({tokens}) THEN NULL "
        f"ELSE NULLIF(regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g'), '') END"
    )


def trim_spaces(x: str) -> str:
    return f"trim({x}, ' ')"


def fold(x: str) -> str:
    return f"lower(strip_accents({x}))"


def key(x: str) -> str:
    return fold(trim_spaces(x))


def blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


def leading_int(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '^[0-9]+', 0), '') AS INTEGER)"


def parse_int(x: str) -> str:
    return leading_int(f"regexp_replace({x}, '[^0-9.]', '', 'g')")


def parse_decimal(x: str, p: int, s: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({x}, '[^0-9.]', '', 'g'), '') AS DECIMAL({p},{s}))"


def parse_price(x: str) -> str:
    return leading_int(f"replace(replace(replace(replace({x}, '£', ''), ',', ''), ' ', ''), '*', '')")


def parse_price_digits(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({x}, '[^0-9]', '', 'g'), '') AS INTEGER)"


def parse_seat(x: str) -> str:
    pattern = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
    return (
        f"CASE WHEN regexp_matches({x}, '{pattern}') "
        f"THEN TRY_CAST(TRY_CAST(trim({x}) AS DECIMAL(38,0)) AS INTEGER) END"
    )


def drivetrain(x: str) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in DRIVETRAIN_CODES.items())
    return f"CASE {key(x)} {whens} ELSE {trim_spaces(x)} END"


def segment(x: str) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in SEGMENT_NAMES.items())
    return f"CASE upper({trim_spaces(x)}) {whens} ELSE {trim_spaces(x)} END"


def measure(src: str, kind, price_parser: str = "default") -> str:
    if kind == "int":
        return parse_int(src)
    if kind == "price":
        return parse_price_digits(src) if price_parser == "digits" else parse_price(src)
    return parse_decimal(src, *kind)


def measures(prefix: str = "", price_parser: str = "default") -> str:
    return ",\n       ".join(f"{measure(prefix + src, kind, price_parser)} AS {name}" for name, src, kind in MEASURES)


def _scaled(col: str, scale: int) -> str:
    """A non-negative decimal of ``scale`` places as an exact integer."""
    return f"CAST(round({col} * {10 ** scale}) AS HUGEINT)" if scale else f"CAST({col} AS HUGEINT)"


def ratio(num: str, num_scale: int, den: str, den_scale: int, scale: int) -> str:
    """``num / den`` rounded half up to ``scale`` places, as DECIMAL(10, scale)."""
    # Bring both to a common integer base, then round with integer division.
    n = _scaled(num, num_scale) + (f" * {10 ** den_scale}" if den_scale else "")
    d = _scaled(den, den_scale) + (f" * {10 ** num_scale}" if num_scale else "")
    p = 10 ** scale
    q = f"(2 * ({n}) * {p} + ({d})) // (2 * ({d}))"
    return (
        f"CASE WHEN {num} > 0 AND {den} > 0 THEN "
        f"TRY_CAST(CAST({q} AS DECIMAL(18,0)) * CAST({1 / p:.{scale}f} AS DECIMAL({scale + 1},{scale})) AS DECIMAL(10,{scale})) END"
    )


def mean(col: str, col_scale: int, scale: int = 2) -> str:
    """Exact mean of the non-null values rounded half up, as DECIMAL(10, scale); an aggregate."""
    n = f"sum({_scaled(col, col_scale)})"
    d = f"count({col}) * {10 ** col_scale}" if col_scale else f"count({col})"
    p = 10 ** scale
    q = f"(2 * ({n}) * {p} + ({d})) // (2 * ({d}))"
    return (
        f"CASE WHEN count({col}) > 0 THEN "
        f"TRY_CAST(CAST({q} AS DECIMAL(18,0)) * CAST({1 / p:.{scale}f} AS DECIMAL({scale + 1},{scale})) AS DECIMAL(10,{scale})) END"
    )


def cleaned_listing_columns(prefix: str = "") -> str:
    return ",\n       ".join(f"{clean(prefix + c)} AS {c}" for c in LISTING_COLUMNS)
