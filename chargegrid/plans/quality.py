"""Data-quality jobs over the bronze and silver layers.

Constraint checks, parse failures, attribute mappings, spelling variants,
model-name collisions, duplicate detection and completeness.  Each is one or
two grouped aggregations with map-side combining; duplicate groups are found
by hashing whole rows, so no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.metrics import with_metrics
from chargegrid.functions.normalize import normalize_class, normalize_drivetrain
from chargegrid.functions.parse import parse_measure, parse_seat
from chargegrid.functions.text import clean_cell, fold, is_blank, strip_whitespace, trim_spaces
from chargegrid.operators.joins import join_dimension
from chargegrid.plans.gold import GOLD_ATTRIBUTES, GOLD_METRIC_NAMES
from chargegrid.plans.silver import company_key, manufacturers, measure_columns, model_key, silver_specs, vehicles
from chargegrid.schemas import (
    BRONZE_LENGTH_LIMITS,
    LISTING_COLUMNS,
    MEASURES,
    SILVER_MANUFACTURER_LENGTH_LIMITS,
    SILVER_VEHICLE_LENGTH_LIMITS,
)
from chargegrid.sources.tables import read_bronze, read_listing_rows

CHECK_SCHEMA = "table_name string, rule string, violations bigint"


def _count():
    return F.count(F.lit(1))


def _key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row (one row: ``violations``)."""
    per_key = df.groupBy(key).agg(_count().alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations"))


def _length_violations(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """All length rules of a table in one pass, as (table_name, rule, violations) rows."""
    counts = df.agg(*[F.count_if(F.char_length(c) > n).alias(c) for c, n in limits.items()])
    stack = ", ".join(f"'length({c})', `{c}`" for c in limits)
    return counts.selectExpr(f"'{table}' AS table_name", f"stack({len(limits)}, {stack}) AS (rule, violations)")


def _rule(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("violations").cast("long"))


def check_constraint_rows(bronze: DataFrame) -> DataFrame:
    manufacturer = manufacturers(bronze)
    vehicle = vehicles(bronze, manufacturer)
    specs = silver_specs(bronze, link="model")
    mref = manufacturer.select(F.col("manufacturer_id").alias("ref_id"))
    vref = vehicle.select(F.col("vehicle_id").alias("ref_id"))
    orphan_vehicles = vehicle.join(mref, F.col("manufacturer_id") == F.col("ref_id"), "left_anti").agg(
        _count().alias("violations")
    )
    orphan_specs = specs.join(vref, F.col("vehicle_bronze_id") == F.col("ref_id"), "left_anti").agg(
        _count().alias("violations")
    )
    names = manufacturer.groupBy(fold("manufacturer_name").alias("k")).agg(_count().alias("n"))
    dup_names = names.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)), F.lit(0)).alias("violations"))
    parts = [
        _rule(_key_violations(bronze, "id"), "bronze_table", "primary_key"),
        _length_violations(bronze, "bronze_table", BRONZE_LENGTH_LIMITS),
        _rule(_key_violations(manufacturer, "manufacturer_id"), "silver_manufacturer", "primary_key"),
        _rule(dup_names, "silver_manufacturer", "unique_name"),
        _length_violations(manufacturer, "silver_manufacturer", SILVER_MANUFACTURER_LENGTH_LIMITS),
        _rule(_key_violations(vehicle, "vehicle_id"), "silver_vehicle", "primary_key"),
        _rule(orphan_vehicles, "silver_vehicle", "references"),
        _length_violations(vehicle, "silver_vehicle", SILVER_VEHICLE_LENGTH_LIMITS),
        _rule(_key_violations(specs, "spec_id"), "silver_specs", "primary_key"),
        _rule(orphan_specs, "silver_specs", "references"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_row_count_rows(bronze: DataFrame) -> DataFrame:
    """Row counts of the six warehouse tables built from ``bronze``, without building them.

    The model-name link makes ``vehicle_rows * rows`` specification rows per
    model group, so the large tables are counted from per-model aggregates
    instead of materialising the join.
    """
    has_company = ~is_blank("company")
    base = bronze.select(
        has_company.alias("has_company"),
        F.when(has_company, company_key()).alias("ck"),
        model_key().alias("mk"),
        parse_measure("price_raw", "price").isNotNull().alias("priced"),
    )
    totals = base.agg(_count().alias("bronze"), F.count_if("has_company").alias("vehicles"))
    makers = base.where("has_company").select("ck").distinct().agg(_count().alias("n"))
    groups = base.where(F.col("mk").isNotNull()).groupBy("mk").agg(
        _count().alias("rows"), F.count_if("has_company").alias("vrows"), F.max(F.col("priced").cast("int")).alias("any_priced")
    )
    specs = groups.agg(F.coalesce(F.sum(F.col("rows") * F.col("vrows")), F.lit(0)).alias("n"))
    priced_groups = groups.where(F.col("any_priced") == 1).select("mk")
    brand_rows = base.where(F.col("has_company") & F.col("mk").isNotNull()).select("ck", "mk").distinct()
    brands = brand_rows.join(priced_groups, "mk", "left_semi").select("ck").distinct().agg(_count().alias("n"))

    def row(df, layer, name, col="n"):
        return df.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col(col).cast("long").alias("row_count"))

    return (
        row(totals, "bronze", "bronze_table", "bronze")
        .unionByName(row(makers, "silver", "silver_manufacturer"))
        .unionByName(row(totals, "silver", "silver_vehicle", "vehicles"))
        .unionByName(row(specs, "silver", "silver_specs"))
        .unionByName(row(specs, "gold", "gold_ev_summary"))
        .unionByName(row(brands, "gold", "gold_brand_summary"))
    )


def parse_failure_rows(bronze: DataFrame) -> DataFrame:
    """Raw values that are present but parse to NULL, per column and distinct value."""
    checks = [("seat", parse_seat("seat"))] + [(src, parse_measure(src, kind)) for _, src, kind in MEASURES]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), p.isNull().alias("failed")) for c, p in checks])
    exploded = bronze.select(F.explode(pairs).alias("p")).select("p.*")
    failed = exploded.where(F.col("raw_value").isNotNull() & F.col("failed"))
    return failed.groupBy("column_name", "raw_value").agg(_count().alias("rows"))


def normalized_attribute_rows(bronze: DataFrame) -> DataFrame:
    per_value = [
        bronze.groupBy(F.col("drivetrain").alias("raw_value")).agg(_count().alias("rows")).select(
            F.lit("drivetrain").alias("attribute"), "raw_value", normalize_drivetrain("raw_value").alias("normalized"), "rows"
        ),
        bronze.groupBy(F.col("class").alias("raw_value")).agg(_count().alias("rows")).select(
            F.lit("class").alias("attribute"), "raw_value", normalize_class("raw_value").alias("normalized"), "rows"
        ),
        bronze.groupBy(F.col("seat").alias("raw_value")).agg(_count().alias("rows")).select(
            F.lit("seat").alias("attribute"), "raw_value", parse_seat("raw_value").cast("string").alias("normalized"), "rows"
        ),
    ]
    return per_value[0].unionByName(per_value[1]).unionByName(per_value[2])


def spelling_variant_rows(bronze: DataFrame) -> DataFrame:
    named = bronze.where(~is_blank("company")).select("id", trim_spaces("company").alias("spelling"))
    spellings = named.groupBy("spelling").agg(_count().alias("rows"), F.min("id").alias("first_id"))
    dim = manufacturers(bronze).select("company_key", "manufacturer_name")
    keyed = spellings.withColumn("company_key", fold("spelling"))
    return join_dimension(keyed, dim, "company_key").select("spelling", "manufacturer_name", "rows", "first_id")


def model_collision_rows(bronze: DataFrame) -> DataFrame:
    """Model keys shared by two or more manufacturers, with the pairs the name match makes."""
    rows = bronze.where(F.col("model").isNotNull()).select(
        "id",
        model_key().alias("mk"),
        trim_spaces("model").alias("model_name"),
        F.when(~is_blank("company"), company_key()).alias("ck"),
    )
    groups = rows.groupBy("mk").agg(
        F.min_by("model_name", "id").alias("model_name"),
        _count().alias("rows"),
        F.count("ck").alias("vehicle_rows"),
    )
    makers = rows.where(F.col("ck").isNotNull()).select("mk", "ck").distinct().groupBy("mk").agg(
        _count().alias("manufacturers")
    )
    shared = makers.where(F.col("manufacturers") >= 2)
    return groups.join(shared, "mk").select(
        "model_name", "rows", "vehicle_rows", "manufacturers", (F.col("vehicle_rows") * F.col("rows")).alias("spec_pairs")
    )


def exact_duplicate_listing_rows(rows: DataFrame, compare_all_columns: bool = False) -> DataFrame:
    """Groups of staged rows identical in every column, identified by file and line.

    Staged rows that share a file name and line number are copies of one
    delivery, so grouping on those two columns finds the same groups while
    shuffling two columns instead of whole rows.  ``compare_all_columns``
    groups on every column instead, for inputs without that guarantee.
    """
    keys = rows.columns if compare_all_columns else ["source_file", "line_no"]
    groups = rows.groupBy(*keys).agg(_count().alias("copies"))
    return groups.where(F.col("copies") >= 2).select("source_file", "line_no", "copies")


def repeated_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows repeating another row's sixteen values; each points at its group's lowest id.

    Rows are grouped on the sixteen values (map-side combined, so a large
    group of copies costs one row per task), and each repeated group's
    minimum id is joined back on the values, null-safe.  The repeated groups
    are broadcast when counted small; otherwise adaptive execution splits a
    partition holding a large group of copies.
    """
    originals = bronze.groupBy(*LISTING_COLUMNS).agg(F.min("id").alias("duplicate_of"), _count().alias("n"))
    repeated = originals.where(F.col("n") > 1).drop("n").select(
        "duplicate_of", *[F.col(c).alias("_" + c) for c in LISTING_COLUMNS]
    )
    cond = F.lit(True)
    for c in LISTING_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col("_" + c))
    joined = join_dimension(bronze, repeated, cond)
    return joined.where(F.col("id") != F.col("duplicate_of")).select("id", "duplicate_of")


def spec_completeness_rows(bronze: DataFrame) -> DataFrame:
    columns = [c for c in LISTING_COLUMNS if c != "company"]
    rows = bronze.where(~is_blank("company")).select(
        company_key().alias("company_key"),
        *[(F.col(c).isNotNull() & (strip_whitespace(c) != "")).cast("long").alias(c) for c in columns],
    )
    per_brand = rows.groupBy("company_key").agg(_count().alias("rows"), *[F.sum(c).alias(c) for c in columns])
    dim = manufacturers(bronze).select("company_key", "manufacturer_name")
    named = join_dimension(per_brand, dim, "company_key")
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = named.selectExpr("manufacturer_name", "rows", f"stack({len(columns)}, {stack}) AS (column_name, filled)")
    return long.select("manufacturer_name", "column_name", "rows", "filled", (F.col("filled") / F.col("rows")).alias("fill_ratio"))


def preview_rows(bronze: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, unchanged, for a manual look; reads no more of the table than they need."""
    return bronze.limit(n)


def gold_validation_rows(bronze: DataFrame) -> DataFrame:
    """Checks of the gold vehicle summary, counted per model instead of over its pairs.

    ``numeric``: source texts that gave no number.  ``populated``: metrics that are NULL.
    ``duplicates``: gold rows beyond the first of each distinct row, keys left aside.  A model's gold rows
    are its vehicles times its source rows, and so are its distinct ones.
    """
    attributes = ["manufacturer_name", "model_name", "drivetrain", "class", "seat"]
    vehicle = vehicles(bronze).where(F.col("model_name").isNotNull()).withColumn("model_key", model_key("model_name"))
    vehicle = vehicle.groupBy("model_key", *attributes).agg(_count().alias("n"))
    vehicle = vehicle.groupBy("model_key").agg(F.sum("n").alias("vehicles"), _count().alias("kinds"))

    texts = {name: text for name, text, _ in MEASURES if name in GOLD_ATTRIBUTES}
    source = bronze.where(F.col("model").isNotNull()).select(
        model_key().alias("model_key"),
        *measure_columns(),
        *[clean_cell(text).isNotNull().cast("long").alias(f"{name}_texts") for name, text in texts.items()],
    )
    source = source.groupBy("model_key", *texts).agg(
        _count().alias("n"), *[F.sum(f"{name}_texts").alias(f"{name}_texts") for name in texts]
    )
    source = with_metrics(source, source.columns)
    checks = [("numeric", name, F.col(f"{name}_texts"), F.col(name).isNull()) for name in texts]
    checks += [("populated", name, F.col("n"), F.col(name).isNull()) for name in GOLD_METRIC_NAMES]
    counted = []
    for i, (_, _, rows, failed) in enumerate(checks):
        counted += [F.sum(rows).alias(f"rows_{i}"), F.sum(F.when(failed, rows).otherwise(0)).alias(f"failures_{i}")]
    source = source.groupBy("model_key").agg(F.sum("n").alias("sources"), _count().alias("readings"), *counted)

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    pairs = F.col("vehicles") * F.col("sources")
    repeats = pairs - F.col("kinds") * F.col("readings")
    results = [(F.lit("duplicates"), F.lit("*"), total(pairs), total(repeats))]
    for i, (check, name, _, _) in enumerate(checks):
        rows, failures = (total(F.col("vehicles") * F.col(f"{c}_{i}")) for c in ("rows", "failures"))
        results.append((F.lit(check), F.lit(name), rows, failures))
    names = ["check_name", "column_name", "rows_checked", "failures"]
    report = F.array(*[F.struct(*[c.alias(n) for n, c in zip(names, result)]) for result in results])
    return vehicle.join(source, "model_key").agg(report.alias("report")).select(F.inline("report"))


def recovered_manufacturer_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows without a manufacturer, named by the other rows of the same model.

    ``company_key`` is filled only when exactly one manufacturer lists the model; ``candidates`` says how many do.
    """
    keyed = bronze.select("id", fold(clean_cell("company")).alias("company_key"), fold(clean_cell("model")).alias("model_key"))
    named = keyed.where(F.col("company_key").isNotNull() & F.col("model_key").isNotNull())
    makers = named.groupBy("model_key", "company_key").agg(_count()).groupBy("model_key").agg(
        _count().alias("makers"), F.min("company_key").alias("maker")
    )
    nameless = keyed.where(F.col("company_key").isNull()).select("id", "model_key")
    return join_dimension(nameless, makers, "model_key", "left").select(
        "id",
        "model_key",
        F.coalesce("makers", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("makers") == 1, F.col("maker")).alias("company_key"),
    )


# -- jobs over a data folder -------------------------------------------------


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, uniqueness, reference and length violations of bronze and silver tables."""
    return check_constraint_rows(read_bronze(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every warehouse table built from the bronze table."""
    return layer_row_count_rows(read_bronze(spark, data_dir))


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the gold vehicle summary has clean numbers, filled metrics and no repeated rows."""
    return gold_validation_rows(read_bronze(spark, data_dir))


def recover_missing_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manufacturer of bronze rows that lack one, where their model has only one."""
    return recovered_manufacturer_rows(read_bronze(spark, data_dir))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw specification values present in bronze that parse to nothing."""
    return parse_failure_rows(read_bronze(spark, data_dir))


def normalized_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw drivetrain, class and seat text with its normalised value."""
    return normalized_attribute_rows(read_bronze(spark, data_dir))


def manufacturer_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of each manufacturer name and how often it occurs."""
    return spelling_variant_rows(read_bronze(spark, data_dir))


def model_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model names shared by several manufacturers and the pairs the name match makes."""
    return model_collision_rows(read_bronze(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows delivered more than once, identical in every column."""
    return exact_duplicate_listing_rows(read_listing_rows(spark, data_dir))


def repeated_bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows repeating another row's values under a different id."""
    return repeated_bronze_rows(read_bronze(spark, data_dir))


def spec_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How completely each manufacturer's bronze rows fill each listing column."""
    return spec_completeness_rows(read_bronze(spark, data_dir))


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five bronze rows for a manual look."""
    return preview_rows(read_bronze(spark, data_dir))


# -- the same rules in DuckDB SQL, for the test-suite --------------------------

from chargegrid.plans import sqltext as _q
from chargegrid.plans.silver import MANUFACTURER_KEYED_SQL, SILVER_SPECS_SQL, SILVER_VEHICLE_SQL


def _length_sql(table: str, source: str, limits: dict[str, int]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'length({c})' AS rule, count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {source}"
        for c, n in limits.items()
    )


def _pk_sql(table: str, source: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'primary_key' AS rule, "
        f"CAST(coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS violations "
        f"FROM (SELECT {key} AS k, count(*) AS n FROM {source} GROUP BY {key})"
    )


_M = f"({MANUFACTURER_KEYED_SQL})"
_V = f"({SILVER_VEHICLE_SQL})"
_S = f"({SILVER_SPECS_SQL})"

CHECK_CONSTRAINTS_SQL = f"""
{_pk_sql('bronze_table', 'bronze_listings', 'id')}
UNION ALL {_length_sql('bronze_table', 'bronze_listings', BRONZE_LENGTH_LIMITS)}
UNION ALL {_pk_sql('silver_manufacturer', _M, 'manufacturer_id')}
UNION ALL SELECT 'silver_manufacturer', 'unique_name', CAST(coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS BIGINT)
  FROM (SELECT {_q.fold('manufacturer_name')} AS k, count(*) AS n FROM {_M} GROUP BY k)
UNION ALL {_length_sql('silver_manufacturer', _M, SILVER_MANUFACTURER_LENGTH_LIMITS)}
UNION ALL {_pk_sql('silver_vehicle', _V, 'vehicle_id')}
UNION ALL SELECT 'silver_vehicle', 'references', count(*) FROM {_V} v
  WHERE NOT EXISTS (SELECT 1 FROM {_M} m WHERE m.manufacturer_id = v.manufacturer_id)
UNION ALL {_length_sql('silver_vehicle', _V, SILVER_VEHICLE_LENGTH_LIMITS)}
UNION ALL {_pk_sql('silver_specs', _S, 'spec_id')}
UNION ALL SELECT 'silver_specs', 'references', count(*) FROM {_S} s
  WHERE NOT EXISTS (SELECT 1 FROM {_V} v WHERE v.vehicle_id = s.vehicle_bronze_id)
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, 'bronze_table' AS table_name, count(*) AS row_count FROM bronze_listings
UNION ALL SELECT 'silver', 'silver_manufacturer', count(*) FROM {_M}
UNION ALL SELECT 'silver', 'silver_vehicle', count(*) FROM {_V}
UNION ALL SELECT 'silver', 'silver_specs', count(*) FROM {_S}
UNION ALL SELECT 'gold', 'gold_ev_summary', count(*) FROM {_S}
UNION ALL SELECT 'gold', 'gold_brand_summary', count(DISTINCT v.manufacturer_id) FROM {_S} s
  JOIN {_V} v ON v.vehicle_id = s.vehicle_bronze_id WHERE s.price_gbp IS NOT NULL
"""

PARSE_FAILURES_SQL = "\nUNION ALL ".join(
    [f"SELECT 'seat' AS column_name, seat AS raw_value, count(*) AS rows FROM bronze_listings "
     f"WHERE seat IS NOT NULL AND ({_q.parse_seat('seat')}) IS NULL GROUP BY seat"]
    + [f"SELECT '{src}', {src}, count(*) FROM bronze_listings WHERE {src} IS NOT NULL AND ({_q.measure(src, kind)}) IS NULL GROUP BY {src}"
       for _, src, kind in MEASURES]
)

NORMALIZED_ATTRIBUTE_VALUES_SQL = f"""
SELECT 'drivetrain' AS attribute, drivetrain AS raw_value, {_q.drivetrain('drivetrain')} AS normalized, count(*) AS rows
FROM bronze_listings GROUP BY drivetrain
UNION ALL SELECT 'class', class, {_q.segment('class')}, count(*) FROM bronze_listings GROUP BY class
UNION ALL SELECT 'seat', seat, CAST({_q.parse_seat('seat')} AS VARCHAR), count(*) FROM bronze_listings GROUP BY seat
"""

MANUFACTURER_SPELLING_VARIANTS_SQL = f"""
SELECT s.spelling, m.manufacturer_name, s.rows, s.first_id FROM (
  SELECT {_q.trim_spaces('company')} AS spelling, count(*) AS rows, min(id) AS first_id
  FROM bronze_listings WHERE NOT {_q.blank('company')} GROUP BY spelling) s
JOIN {_M} m ON {_q.fold('s.spelling')} = m.company_key
"""

MODEL_NAME_COLLISIONS_SQL = f"""
WITH r AS (SELECT id, {_q.key('model')} AS mk, {_q.trim_spaces('model')} AS model_name,
                  CASE WHEN NOT {_q.blank('company')} THEN {_q.key('company')} END AS ck
           FROM bronze_listings WHERE model IS NOT NULL)
SELECT arg_min(model_name, id) AS model_name, count(*) AS rows, count(ck) AS vehicle_rows,
       count(DISTINCT ck) AS manufacturers, count(ck) * count(*) AS spec_pairs
FROM r GROUP BY mk HAVING count(DISTINCT ck) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT source_file, line_no, count(*) AS copies FROM listing_rows GROUP BY ALL HAVING count(*) >= 2
"""

REPEATED_BRONZE_LISTINGS_SQL = f"""
SELECT id, duplicate_of FROM (
  SELECT id, min(id) OVER (PARTITION BY {', '.join(LISTING_COLUMNS)}) AS duplicate_of FROM bronze_listings)
WHERE id <> duplicate_of
"""

SPEC_COMPLETENESS_SQL = "\nUNION ALL ".join(
    f"SELECT m.manufacturer_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE b.{c} IS NOT NULL AND regexp_replace(b.{c}, '^{_q._ws_class()}+|{_q._ws_class()}+$', '', 'g') <> '') AS filled, "
    f"count(*) FILTER (WHERE b.{c} IS NOT NULL AND regexp_replace(b.{c}, '^{_q._ws_class()}+|{_q._ws_class()}+$', '', 'g') <> '') / count(*) AS fill_ratio "
    f"FROM bronze_listings b JOIN {_M} m ON {_q.key('b.company')} = m.company_key "
    f"WHERE NOT {_q.blank('b.company')} GROUP BY m.manufacturer_name"
    for c in LISTING_COLUMNS if c != "company"
)
