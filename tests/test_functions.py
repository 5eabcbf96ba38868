"""Scalar rules: cleaning, normalisation, parsing and metric rounding."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chargegrid.functions.metrics import ratio
from chargegrid.functions.normalize import normalize_class, normalize_drivetrain
from chargegrid.functions.parse import (
    parse_decimal_measure,
    parse_int_measure,
    parse_price,
    parse_price_digits,
    parse_seat,
)
from chargegrid.functions.text import clean_cell, clean_py, fold, fold_py


def _apply(spark, fn, values, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_cell(spark):
    values = [" Acme ", "\t", "N/A", "-", None, "", " N/A ", " x　", "nan", "5"]
    assert _apply(spark, clean_cell, values) == ["Acme", None, None, "-", None, None, "N/A", "x", None, "5"]
    assert [clean_py(v) for v in values] == _apply(spark, clean_cell, values)


def test_fold_matches_python(spark):
    values = ["Škyra", "SKYRA", "skyra", "Ångvik", "Mötrava", "Ćelvo", "Crème Brûlée", None]
    got = _apply(spark, fold, values)
    assert got == [fold_py(v) for v in values]
    assert got[0] == got[1] == got[2] == "skyra"


def test_drivetrain(spark):
    values = ["Rare Wheel Drive", "front wheel drive", "Dual Motor", None, "  All Wheel Drive ", "ALL WHEEL DRÏVE"]
    assert _apply(spark, normalize_drivetrain, values) == ["RWD", "FWD", "Dual Motor", None, "AWD", "AWD"]


def test_class(spark):
    values = ["b", "N", "Jc", None, " e ", "\tC"]
    assert _apply(spark, normalize_class, values) == ["compact", "passenger van", "Jc", None, "executive", "\tC"]


def test_seat(spark):
    assert _apply(spark, parse_seat, ["5", "5.0", "4.5", "5 seats", None, " 7 ", "99999999999"]) == [5, 5, 5, None, None, 7, None]


def test_int_measure(spark):
    values = ["1,836 kg", "unknown", "12.7 kW", "200-250 mi", "99999999999", "-", ".5", None]
    assert _apply(spark, parse_int_measure, values) == [1836, None, 12, 200250, None, None, None, None]


def test_decimal_measure(spark):
    got = _apply(spark, lambda c: parse_decimal_measure(c, 4, 2), ["6.4 sec", "7.345", "100.0", "1.2.3", None])
    assert got == [Decimal("6.40"), Decimal("7.35"), None, None, None]


def test_prices(spark):
    values = ["£25,000*", "£39,990.50", "£", "€41,500", "POA", "£ 39 990", "£0"]
    assert _apply(spark, parse_price, values) == [25000, 39990, None, None, None, 39990, 0]
    digits = _apply(spark, parse_price_digits, values + ["From £31,000"])
    assert digits == [25000, 3999050, None, 41500, None, 39990, 0, 31000]


@pytest.mark.parametrize(
    "num,den,scale,expected",
    [
        (1, 160, 4, Decimal("0.0063")),
        (1, 0, 4, None),
        (0, 5, 4, None),
        (100, Decimal("56.40"), 4, Decimal("1.7730")),
        (39990, Decimal("57.50"), 2, Decimal("695.48")),
        (10**9, 1, 2, None),
    ],
)
def test_ratio_rounds_once(spark, num, den, scale, expected):
    df = spark.createDataFrame([(num, Decimal(den))], "a long, b decimal(10,2)")
    assert df.select(ratio(F.col("a"), F.col("b"), scale, den_places=2)).first()[0] == expected


@pytest.mark.parametrize("text,lenient", [("99999999999 mi", None), ("12.7 kW", 12), ("1.2.3", 1)])
def test_strict_parsing_raises_where_the_default_is_lenient(spark, text, lenient):
    from pyspark.errors import PySparkException

    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_int_measure("v")).first()[0] == lenient
    with pytest.raises(PySparkException):
        df.select(parse_int_measure("v", strict=True)).collect()


def test_fold_spells_out_hangul(spark):
    import unicodedata

    from chargegrid.functions.text import fold

    names = ["현대 Ioniq", "각", "가", "힣é"]
    got = spark.createDataFrame([(n,) for n in names], "name string").select(fold("name")).collect()
    plain = [unicodedata.normalize("NFD", n.lower()).replace("\u0301", "") for n in names]
    assert [r[0] for r in got] == plain
