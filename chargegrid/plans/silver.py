"""Silver layer: manufacturer dimension, vehicles and parsed specifications.

* Manufacturers are the distinct non-blank company names, compared after
  trimming spaces and ignoring case and accents; the spelling on the lowest
  bronze id names the manufacturer, and that id is its key.
* Vehicles are the bronze rows with a company, linked to their manufacturer,
  with normalised drivetrain, class and seat.  Nothing is deduplicated.
* Specifications attach parsed measures to vehicles.  ``link="model"`` pairs
  each vehicle with every bronze row of the same model name, brand ignored,
  as the warehouse has always done (a name shared by n rows gives n² rows);
  ``link="row"`` gives each vehicle its own row's measures and needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.normalize import normalize_class, normalize_drivetrain
from chargegrid.functions.parse import parse_measure, parse_seat
from chargegrid.functions.text import fold, is_blank, trim_spaces
from chargegrid.operators.joins import join_dimension
from chargegrid.operators.keys import with_dense_id
from chargegrid.operators.pairs import pair_join
from chargegrid.schemas import MEASURES
from chargegrid.sources.layers import built_table
from chargegrid.sources.tables import read_bronze
from chargegrid.plans import sqltext as _q

SPEC_COLUMNS = [
    "spec_id", "vehicle_bronze_id", "source_bronze_id",
    *[m[0] for m in MEASURES],
]


def company_key(c="company"):
    return fold(trim_spaces(c))


def model_key(c="model"):
    return fold(trim_spaces(c))


def manufacturers(bronze: DataFrame) -> DataFrame:
    """``manufacturer_id, manufacturer_name, company_key``: one row per distinct company.

    A partial aggregation per partition, so each task ships one row per
    manufacturer it saw; a brand holding a third of all rows costs nothing.
    """
    named = bronze.where(~is_blank("company")).select(
        "id", trim_spaces("company").alias("name"), company_key().alias("company_key")
    )
    return named.groupBy("company_key").agg(
        F.min("id").alias("manufacturer_id"),
        F.min_by("name", "id").alias("manufacturer_name"),
    ).select("manufacturer_id", "manufacturer_name", "company_key")


def vehicles(bronze: DataFrame, manufacturer: DataFrame | None = None, carry: list | None = None) -> DataFrame:
    """One row per bronze row with a company, linked to its manufacturer.

    ``carry`` adds further expressions over the same bronze row (parsed
    measures, for the row link) without a second pass or join.
    """
    manufacturer = manufacturer if manufacturer is not None else manufacturers(bronze)
    carry = carry or []
    rows = bronze.where(~is_blank("company")).select(
        F.col("id").alias("bronze_id"),
        company_key().alias("company_key"),
        F.col("model").alias("model_name"),
        normalize_drivetrain("drivetrain").alias("drivetrain"),
        normalize_class("class").alias("class"),
        parse_seat("seat").alias("seat"),
        *carry,
    )
    dim = manufacturer.select("company_key", "manufacturer_id", "manufacturer_name")
    return join_dimension(rows, dim, "company_key").select(
        F.col("bronze_id").alias("vehicle_id"),
        "bronze_id", "manufacturer_id", "manufacturer_name", "model_name",
        "drivetrain", "class", "seat",
        *[c for c in rows.columns if c not in _VEHICLE_SOURCE_COLUMNS],
    )


_VEHICLE_SOURCE_COLUMNS = {"bronze_id", "company_key", "model_name", "drivetrain", "class", "seat"}


def measure_columns(price_parser: str = "default") -> list:
    """The parsed measures of a bronze row, as expressions."""
    return [parse_measure(src, kind, price_parser).alias(name) for name, src, kind in MEASURES]


def parsed_sources(bronze: DataFrame, price_parser: str = "default", carry: list | None = None) -> DataFrame:
    """Every bronze row's parsed measures, keyed by its model key (narrow, before any shuffle).

    ``carry`` adds further expressions over the same row.
    """
    return bronze.where(F.col("model").isNotNull()).select(
        F.col("id").alias("source_bronze_id"),
        model_key().alias("model_key"),
        *measure_columns(price_parser),
        *(carry or []),
    )


def vehicle_spec_pairs(
    bronze: DataFrame,
    link: str = "model",
    price_parser: str = "default",
    manufacturer: DataFrame | None = None,
) -> DataFrame:
    """Vehicles (all their columns) paired with the parsed measures of their source rows.

    ``link="model"`` equi-joins vehicles and bronze rows on the model key;
    only the key and typed measures cross the shuffle, the join is sized by
    its number of pairs and a popular model is split over several tasks
    (:func:`chargegrid.operators.pairs.pair_join`).  ``link="row"`` parses
    the vehicle's own row in the same pass and needs no join at all.
    """
    if link == "row":
        carry = [F.col("id").alias("source_bronze_id"), *measure_columns(price_parser)]
        return vehicles(bronze, manufacturer, carry=carry)
    if link != "model":
        raise ValueError(f"unknown link mode {link!r}; use 'model' or 'row'")
    vehicle = vehicles(bronze, manufacturer)
    keyed = vehicle.where(F.col("model_name").isNotNull()).withColumn("model_key", model_key("model_name"))
    return pair_join(keyed, parsed_sources(bronze, price_parser), "model_key").drop("model_key")


def specs_from_pairs(pairs: DataFrame, with_ids: bool = True) -> DataFrame:
    out = pairs.select(
        F.col("bronze_id").alias("vehicle_bronze_id"), "source_bronze_id", *[m[0] for m in MEASURES]
    )
    if not with_ids:
        return out
    return with_dense_id(out, "spec_id", ["vehicle_bronze_id", "source_bronze_id"]).select(*SPEC_COLUMNS)


def silver_specs(
    bronze: DataFrame, link: str = "model", price_parser: str = "default", with_ids: bool = True
) -> DataFrame:
    return specs_from_pairs(vehicle_spec_pairs(bronze, link, price_parser), with_ids)


# -- jobs over a data folder -------------------------------------------------


def build_silver_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manufacturer dimension built from ``bronze_listings``."""
    return built_table(manufacturers(read_bronze(spark, data_dir)).drop("company_key"), "silver", "silver_manufacturer")


def build_silver_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle table built from ``bronze_listings``."""
    return built_table(vehicles(read_bronze(spark, data_dir)), "silver", "silver_vehicle")


def build_silver_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specifications matched on model name alone (the warehouse's standard link)."""
    return built_table(silver_specs(read_bronze(spark, data_dir), link="model"), "silver", "silver_specs")


def build_silver_specs_row_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specifications from each vehicle's own bronze row: linear, no join on names."""
    return built_table(silver_specs(read_bronze(spark, data_dir), link="row"), "silver", "silver_specs")


def build_silver_specs_digit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-name specifications with the price parser that keeps every digit."""
    specs = silver_specs(read_bronze(spark, data_dir), link="model", price_parser="digits")
    return built_table(specs, "silver", "silver_specs")


# -- the same rules in DuckDB SQL, for the test-suite --------------------------


MANUFACTURER_KEYED_SQL = f"""
SELECT min(id) AS manufacturer_id, arg_min({_q.trim_spaces('company')}, id) AS manufacturer_name,
       {_q.key('company')} AS company_key
FROM bronze_listings WHERE NOT {_q.blank('company')}
GROUP BY {_q.key('company')}
"""

SILVER_MANUFACTURER_SQL = f"SELECT manufacturer_id, manufacturer_name FROM ({MANUFACTURER_KEYED_SQL})"

SILVER_VEHICLE_SQL = f"""
SELECT b.id AS vehicle_id, b.id AS bronze_id, m.manufacturer_id, m.manufacturer_name,
       b.model AS model_name, {_q.drivetrain('b.drivetrain')} AS drivetrain,
       {_q.segment('b.class')} AS class, {_q.parse_seat('b.seat')} AS seat
FROM bronze_listings b JOIN ({MANUFACTURER_KEYED_SQL}) m ON {_q.key('b.company')} = m.company_key
WHERE NOT {_q.blank('b.company')}
"""


def vehicle_spec_pairs_sql(link: str = "model", price_parser: str = "default") -> str:
    """Vehicles joined with their source rows' measures, in DuckDB SQL."""
    if link == "row":
        return f"""
SELECT v.*, b.id AS source_bronze_id, {_q.measures('b.', price_parser)}
FROM ({SILVER_VEHICLE_SQL}) v JOIN bronze_listings b ON b.id = v.bronze_id
"""
    return f"""
SELECT v.*, s.* EXCLUDE (model_key)
FROM ({SILVER_VEHICLE_SQL}) v
JOIN (SELECT id AS source_bronze_id, {_q.key('model')} AS model_key, {_q.measures('', price_parser)}
      FROM bronze_listings WHERE model IS NOT NULL) s
  ON {_q.key('v.model_name')} = s.model_key
"""


def silver_specs_sql(link: str = "model", price_parser: str = "default") -> str:
    cols = ", ".join(m[0] for m in MEASURES)
    return f"""
SELECT row_number() OVER (ORDER BY bronze_id, source_bronze_id) AS spec_id,
       bronze_id AS vehicle_bronze_id, source_bronze_id, {cols}
FROM ({vehicle_spec_pairs_sql(link, price_parser)})
"""


SILVER_SPECS_SQL = silver_specs_sql("model")
SILVER_SPECS_ROW_LINK_SQL = silver_specs_sql("row")
SILVER_SPECS_DIGIT_PRICE_SQL = silver_specs_sql("model", "digits")
