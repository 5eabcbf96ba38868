"""Derived vehicle metrics: exact ratios rounded once, half up.

Inputs are integers or decimals with two places, so a ratio is computed on
exact 64-bit integers: both sides are scaled to whole numbers and the
half-up rounding is one integer division, ``(2*n*10^s + d) div (2*d)``.
Nothing is rounded twice (a narrow decimal quotient would turn 1.7730 into
1.7731), and no arbitrary-precision arithmetic runs per row.  Results that
overflow their column type become NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.functions.text import _col

_WIDE = "decimal(22,12)"


def _scaled(c: Column, places: int) -> Column:
    """A non-negative decimal with ``places`` decimal places as an exact whole number.

    The value times 10^places is within far less than 0.5 of a whole number
    as a double, so adding 0.5 and flooring recovers it exactly; this avoids
    ``round``, which Spark evaluates with arbitrary-precision arithmetic.
    """
    if not places:
        return c.cast("long")
    return F.floor(c.cast("double") * (10**places) + 0.5).cast("long")


def ratio_of_units(n: Column, d: Column, scale: int, precision: int = 10) -> Column:
    """``n / d`` for positive whole numbers below 2^40, rounded half up to ``scale`` places.

    ``x - x mod y`` is an exact multiple of ``y`` (both below 2^53), so the
    floating-point division that follows is exact; the result is built as a
    compact decimal without arbitrary-precision arithmetic.
    """
    x = n * (2 * 10**scale) + d
    y = d * 2
    units = ((x - F.pmod(x, y)) / y).cast("long")
    step = F.lit(Decimal(1).scaleb(-scale))
    return (units.try_cast(f"decimal({precision},0)") * step).try_cast(f"decimal({precision},{scale})")


def ratio(numerator, denominator, scale: int, precision: int = 10, num_places: int = 0, den_places: int = 0) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places.

    ``num_places``/``den_places`` are the inputs' decimal places (0 for
    integers).  NULL unless both inputs are non-null and above zero, or if
    the result does not fit ``decimal(precision, scale)``.
    """
    a, b = _col(numerator), _col(denominator)
    n = _scaled(a, num_places) * (10**den_places)
    d = _scaled(b, den_places) * (10**num_places)
    return F.when((a > 0) & (b > 0), ratio_of_units(n, d, scale, precision))


def rounded_mean(c, scale: int = 2, precision: int = 10) -> Column:
    """Exact mean of the non-null values, rounded once half up; an aggregate."""
    return F.round(F.avg(_col(c).cast(_WIDE)), scale).try_cast(f"decimal({precision},{scale})")


# Gold metrics: (output column, numerator, denominator, scale).  A literal 1
# as numerator makes a reciprocal score.
GOLD_METRICS = [
    ("price_per_kwh", "price_gbp", "battery_kwh", 2),
    ("price_per_mile", "price_gbp", "range_miles", 2),
    ("value_score", "range_miles", "price_gbp", 4),
    ("performance_score", 1, "zero_to_sixty_sec", 4),
    ("efficiency_score", 1, "efficiency_whpm", 4),
    ("charging_score", "rapidcharge_kw", "battery_kwh", 4),
    ("price_per_weight", "price_gbp", "weight_kg", 4),
]


# Decimal places of the measures that are not whole numbers.
MEASURE_PLACES = {"battery_kwh": 2, "zero_to_sixty_sec": 2}


def _units(name: str) -> str:
    return f"_units_{name}"


def with_metrics(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the seven gold metrics.

    Each measure is first turned into a whole number on a common base of two
    decimal places, once per row, in its own projection; the ratios then
    only do integer arithmetic on those columns.
    """
    measures = sorted({m for _, num, den, _ in GOLD_METRICS for m in (num, den) if isinstance(m, str)})
    base = 2
    units = [(_scaled(F.col(m), MEASURE_PLACES.get(m, 0)) * (10 ** (base - MEASURE_PLACES.get(m, 0)))).alias(_units(m)) for m in measures]
    staged = df.select(*keep, *[c for c in measures if c not in keep], *units)
    out = []
    for name, num, den, scale in GOLD_METRICS:
        n = F.lit(num * 10**base).cast("long") if isinstance(num, int) else F.col(_units(num))
        positive = (F.col(den) > 0) if isinstance(num, int) else (F.col(num) > 0) & (F.col(den) > 0)
        out.append(F.when(positive, ratio_of_units(n, F.col(_units(den)), scale)).alias(name))
    return staged.select(*keep, *out)


def metric_columns() -> list[Column]:
    """The seven gold metrics as standalone expressions (see :func:`with_metrics` for the fast form)."""
    out = []
    for name, num, den, scale in GOLD_METRICS:
        n = F.lit(num) if isinstance(num, int) else F.col(num)
        places = 0 if isinstance(num, int) else MEASURE_PLACES.get(num, 0)
        out.append(ratio(n, den, scale, num_places=places, den_places=MEASURE_PLACES.get(den, 0)).alias(name))
    return out
