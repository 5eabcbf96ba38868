"""Normalisation of the categorical listing attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargegrid.functions.text import _col, fold, trim_spaces
from chargegrid.schemas import DRIVETRAIN_CODES, SEGMENT_NAMES


def normalize_drivetrain(c) -> Column:
    """AWD / RWD / FWD for the known tooltips (ignoring case and accents), else the trimmed text."""
    trimmed = trim_spaces(_col(c))
    key = fold(trimmed)
    out = None
    for text, code in DRIVETRAIN_CODES.items():
        out = F.when(key == text, F.lit(code)) if out is None else out.when(key == text, F.lit(code))
    return out.otherwise(trimmed)


def normalize_class(c) -> Column:
    """Segment name for a known segment letter (any case), else the trimmed text."""
    trimmed = trim_spaces(_col(c))
    key = F.upper(trimmed)
    out = None
    for letter, name in SEGMENT_NAMES.items():
        out = F.when(key == letter, F.lit(name)) if out is None else out.when(key == letter, F.lit(name))
    return out.otherwise(trimmed)
