"""Column lists, schemas and the fixed vocabularies of the listing warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen listing columns, in the order the staging file and bronze use.
LISTING_COLUMNS = [
    "company", "model", "drivetrain", "class", "seat",
    "price_raw",
    "range_raw", "efficiency", "weight",
    "zero_to_sixty", "one_stop_range",
    "battery", "rapidcharge", "towing",
    "boot_space", "price_range",
]

# Specification labels shown on listing cards and the staging column each
# one fills.  Labels match exactly and case-sensitively; anything else is
# ignored by extraction.
SPEC_LABEL_COLUMNS = {
    "Range": "range_raw",
    "Range*": "range_raw",
    "Efficiency": "efficiency",
    "Efficiency*": "efficiency",
    "Weight": "weight",
    "0-62": "zero_to_sixty",
    "0-62*": "zero_to_sixty",
    "1-Stop Range": "one_stop_range",
    "Battery": "battery",
    "Battery*": "battery",
    "Rapidcharge": "rapidcharge",
    "Rapidcharge*": "rapidcharge",
    "Towing": "towing",
    "Boot Space": "boot_space",
    "Price/range": "price_range",
    "Price/range*": "price_range",
}

# Columns filled from the specification block, in staging order.
SPEC_COLUMNS = [
    "range_raw", "efficiency", "weight", "zero_to_sixty", "one_stop_range",
    "battery", "rapidcharge", "towing", "boot_space", "price_range",
]

# Text that the staging-file reader treats as a missing value (the default
# missing-value markers of the CSV reader the loader was written against).
MISSING_VALUE_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Drivetrain tooltips and their short codes; compared ignoring case and
# accents.  The misspelt "Rare Wheel Drive" occurs on the site.
DRIVETRAIN_CODES = {
    "all wheel drive": "AWD",
    "rear wheel drive": "RWD",
    "rare wheel drive": "RWD",
    "front wheel drive": "FWD",
}

# Market-segment letters and their names; compared after upper-casing.
SEGMENT_NAMES = {
    "A": "mini",
    "B": "compact",
    "C": "medium",
    "D": "large",
    "E": "executive",
    "F": "luxury",
    "N": "passenger van",
    "S": "sports",
}

# Character limits of the warehouse's text columns.
BRONZE_LENGTH_LIMITS = {
    "company": 100, "model": 200, "drivetrain": 100, "class": 100, "seat": 20,
    **{c: 50 for c in LISTING_COLUMNS[5:]},
}
SILVER_MANUFACTURER_LENGTH_LIMITS = {"manufacturer_name": 100}
SILVER_VEHICLE_LENGTH_LIMITS = {"model_name": 200, "drivetrain": 50, "class": 50}


def _strings(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


STAGING_SCHEMA = T.StructType(_strings(LISTING_COLUMNS))

LISTING_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("scraped_at", T.TimestampType(), True),
        *_strings(LISTING_COLUMNS),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), *_strings(LISTING_COLUMNS)]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("html", T.StringType(), True),
    ]
)

# Parsed measures of a specification row: (column, source column, kind).
# kind is "int", a (precision, scale) decimal, or "price".
MEASURES = [
    ("range_miles", "range_raw", "int"),
    ("efficiency_whpm", "efficiency", "int"),
    ("weight_kg", "weight", "int"),
    ("zero_to_sixty_sec", "zero_to_sixty", (4, 2)),
    ("one_stop_range_miles", "one_stop_range", "int"),
    ("battery_kwh", "battery", (5, 2)),
    ("rapidcharge_kw", "rapidcharge", "int"),
    ("towing_kg", "towing", "int"),
    ("boot_space_liters", "boot_space", "int"),
    ("price_per_mile", "price_range", "int"),
    ("price_gbp", "price_raw", "price"),
]
MEASURE_COLUMNS = [m[0] for m in MEASURES]
