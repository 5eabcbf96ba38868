"""Property tests: the Spark expressions agree with plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargegrid.functions.parse import parse_int_measure, parse_price, parse_price_digits
from chargegrid.functions.text import clean_cell, clean_py, fold, fold_py
from chargegrid.schemas import MISSING_VALUE_TOKENS

# Text drawn from letters with and without accents, digits, separators,
# currency signs and assorted whitespace, plus the missing-value tokens.
ALPHABET = "aAzZéÉšŠåÅöÖçÇ0123456789 .,-*£€/\t 　 ́"
texts = st.one_of(st.text(alphabet=ALPHABET, max_size=14), st.sampled_from(MISSING_VALUE_TOKENS), st.none())


def _int_py(s):
    if s is None:
        return None
    kept = re.sub(r"[^0-9.]", "", s)
    m = re.match(r"[0-9]+", kept)
    if not kept or not m:
        return None
    v = int(m.group(0))
    return v if v <= 2**31 - 1 else None


def _price_py(s):
    if s is None:
        return None
    kept = s.replace("£", "").replace(",", "").replace(" ", "").replace("*", "")
    m = re.match(r"[0-9]+", kept)
    if not kept or not m:
        return None
    v = int(m.group(0))
    return v if v <= 2**31 - 1 else None


def _digits_py(s):
    if s is None:
        return None
    kept = re.sub(r"[^0-9]", "", s)
    if not kept:
        return None
    v = int(kept)
    return v if v <= 2**31 - 1 else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=60))
def test_expressions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        clean_cell("v").alias("c"),
        fold("v").alias("f"),
        parse_int_measure("v").alias("i"),
        parse_price("v").alias("p"),
        parse_price_digits("v").alias("d"),
    ).collect()
    for v, r in zip(values, rows):
        assert r.c == clean_py(v)
        assert r.f == fold_py(v)
        assert r.i == _int_py(v)
        assert r.p == _price_py(v)
        assert r.d == _digits_py(v)
