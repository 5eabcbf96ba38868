"""Time-ordered jobs over staged listing rows: latest state, price history, file diffs.

Staged rows are keyed by manufacturer and model: the cleaned company and
model, lower-cased with accents removed.  Files arrive in ascending
``source_file`` order; rows with equal ``source_file`` and ``line_no`` are
copies of one delivery, which is how repeated deliveries are recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.functions.normalize import normalize_class, normalize_drivetrain
from chargegrid.functions.parse import parse_measure, parse_price, parse_seat
from chargegrid.functions.text import clean_cell, fold
from chargegrid.operators.conform import clean_cells
from chargegrid.operators.joins import join_dimension
from chargegrid.operators.sequence import with_neighbors
from chargegrid.schemas import LISTING_COLUMNS, MEASURES
from chargegrid.sources.tables import read_listing_rows

KEY = ["company_key", "model_key"]
OBS_ORDER = ["scraped_at", "source_file", "line_no"]
DELIVERY = ["source_file", "line_no"]


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Staged rows with ``company_key`` and ``model_key`` (NULL when the cleaned cell is NULL)."""
    return rows.withColumn("company_key", fold(clean_cell("company"))).withColumn(
        "model_key", fold(clean_cell("model"))
    )


def distinct_deliveries(rows: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): repeated deliveries are identical, keep one."""
    return rows.dropDuplicates(DELIVERY)


def observations(rows: DataFrame) -> DataFrame:
    """Distinct priced observations with both keys: keys, order columns and ``price_gbp``."""
    keyed = keyed_rows(distinct_deliveries(rows)).withColumn("price_gbp", parse_price(clean_cell("price_raw")))
    return keyed.where(
        F.col("company_key").isNotNull() & F.col("model_key").isNotNull() & F.col("price_gbp").isNotNull()
    ).select(*KEY, *OBS_ORDER, "price_gbp")


def latest_listing_rows(rows: DataFrame) -> DataFrame:
    keyed = keyed_rows(rows).where(F.col("company_key").isNotNull() & F.col("model_key").isNotNull())
    latest = F.max_by(
        F.struct("source_file", "line_no", "scraped_at", clean_cell("price_raw").alias("price_raw"),
                 clean_cell("range_raw").alias("range_raw")),
        F.struct(*OBS_ORDER),
    )
    return keyed.groupBy(*KEY).agg(latest.alias("r")).select(
        *KEY, "r.source_file", "r.line_no", "r.scraped_at", "r.price_raw", "r.range_raw"
    )


def current_listing_rows(rows: DataFrame) -> DataFrame:
    """Per key, the row of the greatest file and then line: the state after merging files in order."""
    keyed = keyed_rows(rows).where(F.col("company_key").isNotNull() & F.col("model_key").isNotNull())
    last = F.max_by(F.struct("source_file", "line_no", "scraped_at"), F.struct(*DELIVERY))
    return keyed.groupBy(*KEY).agg(last.alias("r")).select(*KEY, "r.source_file", "r.line_no", "r.scraped_at")


def _hour(c: str = "scraped_at"):
    return F.date_trunc("hour", F.col(c))


def price_history_rows(rows: DataFrame) -> DataFrame:
    """Runs of equal consecutive prices per key as validity intervals.

    A key's timeline is cut into hours, so a popular model is spread over many tasks.  Every hour is
    summed up in one row; one pass over those tells each hour which price it continues and where the
    next run after it starts.
    """
    hour_key = [*KEY, "hour"]
    hour = Window.partitionBy(*hour_key)
    in_order = hour.orderBy(*OBS_ORDER)
    price = F.col("price_gbp")
    placed = observations(rows).withColumn("hour", _hour()).select(
        "*", F.lag(price).over(in_order).alias("before"), F.row_number().over(in_order).alias("place")
    )
    changed = F.col("before") != price
    start = F.struct("place", "scraped_at")
    hours = placed.groupBy(*hour_key).agg(
        F.count(F.lit(1)).alias("size"),
        F.min(start).alias("first"),
        F.min_by(price, "place").alias("first_price"),
        F.max_by(price, "place").alias("last_price"),
        F.min(F.when(changed, start)).alias("first_change"),
    )
    forward = Window.partitionBy(*KEY).orderBy("hour")
    carried = hours.select(
        "*", F.lag("last_price").over(forward).alias("carried"), (F.sum("size").over(forward) - F.col("size")).alias("offset")
    )
    continues = F.col("carried") == F.col("first_price")
    opening = F.when(continues, F.col("first_change")).otherwise(F.col("first"))
    opening = F.when(opening.isNotNull(), F.struct((F.col("offset") + opening["place"]).alias("pos"), opening["scraped_at"].alias("at")))
    # Backwards, the nearest later run is the last one seen, which needs a single pass.
    later = Window.partitionBy(*KEY).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    linked = carried.withColumn("opening", opening).select(
        *hour_key, "carried", "offset",
        F.last("opening", ignorenulls=True).over(later).alias("next_run"),
        F.sum("size").over(Window.partitionBy(*KEY)).alias("total"),
    )
    starts = placed.where(F.col("before").isNull() | changed).withColumn("next_here", F.lead(start).over(in_order))
    first_of_run = F.col("before").isNotNull() | F.col("carried").isNull() | (F.col("carried") != price)
    here, after = F.col("next_here"), F.col("next_run")
    end = F.coalesce(F.col("offset") + here["place"], after["pos"], F.col("total") + 1)
    return starts.join(linked, hour_key).where(first_of_run).select(
        *KEY,
        "price_gbp",
        F.col("scraped_at").alias("valid_from"),
        F.coalesce(here["scraped_at"], after["at"]).alias("valid_to"),
        (end - F.col("offset") - F.col("place")).alias("observations"),
    )


def brand_price_index_rows(rows: DataFrame) -> DataFrame:
    """Monthly mean price per manufacturer, weighted by how long each price was valid, and its index.

    An interval counts in every calendar month it touches with the part that lies there; the price
    still valid ends at the latest scrape of all rows.  The index is 100 in a manufacturer's first month.
    """
    end = F.coalesce("valid_to", rows.agg(F.max("scraped_at")).scalar())
    spans = price_history_rows(rows).select("company_key", "price_gbp", "valid_from", end.alias("valid_end"))
    first, last = F.trunc("valid_from", "month"), F.trunc("valid_end", "month")
    months = spans.withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    clock = dict(rows.dtypes)["scraped_at"]
    starts = F.greatest("valid_from", F.col("month").cast(clock))
    ends = F.least("valid_end", F.add_months("month", 1).cast(clock))
    parts = months.select("company_key", "month", "price_gbp", F.timestamp_diff("MICROSECOND", starts, ends).alias("part"))
    part = F.col("part").cast("decimal(20,0)")
    # Whole microseconds add up exactly, whatever the order of the rows.
    sums = parts.groupBy("company_key", "month").agg(
        F.sum(part).cast("double").alias("valid"), F.sum(part * F.col("price_gbp")).cast("double").alias("weighted")
    )
    means = sums.where(F.col("valid") > 0).withColumn("avg_price_gbp", F.col("weighted") / F.col("valid"))
    base = F.first("avg_price_gbp").over(Window.partitionBy("company_key").orderBy("month"))
    return means.withColumn("base", base).select(
        "company_key",
        "month",
        (F.col("valid") / 86_400_000_000).alias("valid_days"),
        "avg_price_gbp",
        F.when(F.col("base") != 0, F.col("avg_price_gbp") / F.col("base") * 100).alias("price_index"),
    )


def model_catalogue_rows(rows: DataFrame) -> DataFrame:
    """One row per manufacturer and model: first and last sighting, files, latest known specifications.

    Each specification comes from the latest row that states it, so a later row with gaps erases nothing.
    """
    keyed = keyed_rows(rows).where(F.col("company_key").isNotNull() & F.col("model_key").isNotNull())
    cleaned = clean_cells(keyed, LISTING_COLUMNS)
    specs = {
        "manufacturer_name": F.col("company"),
        "model_name": F.col("model"),
        "drivetrain": normalize_drivetrain("drivetrain"),
        "class": normalize_class("class"),
        "seat": parse_seat("seat"),
        **{name: parse_measure(source, kind) for name, source, kind in MEASURES if name != "price_per_mile"},
    }
    typed = cleaned.select(*KEY, *OBS_ORDER, *[c.alias(f"known_{name}") for name, c in specs.items()])
    latest = [
        F.max_by(f"known_{name}", F.when(F.col(f"known_{name}").isNotNull(), F.struct(*OBS_ORDER))).alias(name)
        for name in specs
    ]
    names, measures = latest[:2], latest[2:]
    seen = [F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen")]
    return typed.groupBy(*KEY).agg(*names, *seen, F.countDistinct("source_file").alias("files"), *measures)


def price_change_rows(rows: DataFrame) -> DataFrame:
    obs = with_neighbors(observations(rows), KEY, OBS_ORDER, ["price_gbp"], _hour())
    changed = obs.where(F.col("has_prev") & (F.col("prev_price_gbp") != F.col("price_gbp")))
    old, new = F.col("prev_price_gbp"), F.col("price_gbp")
    return changed.select(
        *KEY,
        F.col("scraped_at").alias("changed_at"),
        old.alias("old_price"),
        new.alias("new_price"),
        F.when(old != 0, (new - old) / old * 100).alias("change_pct"),
    )


def price_alert_rows(rows: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Rows whose price moved by ``threshold`` or more from the key's previous row in arrival order."""
    return price_moves(observations(rows), threshold)


def price_moves(prices: DataFrame, threshold: float, carried: DataFrame | None = None) -> DataFrame:
    """Moves of ``threshold`` or more between neighbouring prices of a key, in (file, line) order.

    Each staged file is one bucket.  ``carried`` holds the last price of a key before all rows
    here, for callers that process the rows in parts; carried rows raise no alert.
    """
    prices = prices.select(*KEY, *DELIVERY, "price_gbp", F.lit(True).alias("fresh"))
    if carried is not None:
        prices = prices.unionByName(carried.select(*KEY, *DELIVERY, "price_gbp", F.lit(False).alias("fresh")))
    linked = with_neighbors(prices, KEY, DELIVERY, ["price_gbp"], F.col("source_file"))
    prev = F.col("prev_price_gbp")
    moved = F.abs(F.col("price_gbp") - prev) / prev >= threshold
    return linked.where((prev > 0) & moved & F.col("fresh")).select(*DELIVERY, *KEY, prev.alias("previous"), "price_gbp")


def daily_brand_listing_rows(rows: DataFrame) -> DataFrame:
    keyed = keyed_rows(distinct_deliveries(rows)).where(F.col("company_key").isNotNull())
    keyed = keyed.select(
        F.to_date("scraped_at").alias("day"), "company_key", "model_key",
        parse_price(clean_cell("price_raw")).alias("price_gbp"),
    )
    # Two-level aggregation: per (day, brand, model) first, so the distinct
    # model count needs no per-group set.
    per_model = keyed.groupBy("day", "company_key", "model_key").agg(
        F.count(F.lit(1)).alias("n"), F.count("price_gbp").alias("p"), F.sum("price_gbp").alias("s")
    )
    return per_model.groupBy("day", "company_key").agg(
        F.sum("n").alias("listings"),
        F.count("model_key").alias("models"),
        F.sum("p").alias("priced"),
        (F.sum("s") / F.sum("p")).alias("avg_price"),
    )


def brand_snapshot_share_rows(rows: DataFrame) -> DataFrame:
    keyed = keyed_rows(rows).where(F.col("company_key").isNotNull())
    counts = keyed.groupBy("source_file", "company_key").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("source_file"))
    return counts.withColumn("share", F.col("listings") / total)


def _file_order(rows: DataFrame) -> DataFrame:
    """``source_file`` with the file before it; one row per staged file.

    Numbering files in one window is bounded by the number of files, which
    is one per scrape run, not by the number of rows.
    """
    files = rows.select("source_file").distinct()
    return files.withColumn("prev_file", F.lag("source_file").over(Window.orderBy("source_file")))


def new_and_dropped_model_rows(rows: DataFrame) -> DataFrame:
    keyed = keyed_rows(rows).where(F.col("company_key").isNotNull() & F.col("model_key").isNotNull())
    present = keyed.select("source_file", *KEY).distinct()
    order = _file_order(rows).where(F.col("prev_file").isNotNull())
    # new: in f, not in the file before f
    cur = join_dimension(present, order, "source_file")
    prev_present = present.withColumnRenamed("source_file", "prev_file")
    new = cur.join(prev_present, ["prev_file", *KEY], "left_anti").select("source_file", *KEY, F.lit("new").alias("change"))
    # dropped: in the file before f, not in f
    nxt = order.withColumnRenamed("source_file", "next_file").withColumnRenamed("prev_file", "source_file")
    before = join_dimension(present, nxt, "source_file")
    cur_present = present.withColumnRenamed("source_file", "next_file")
    dropped = before.join(cur_present, ["next_file", *KEY], "left_anti").select(
        F.col("next_file").alias("source_file"), *KEY, F.lit("dropped").alias("change")
    )
    return new.unionByName(dropped)


def late_listing_row_rows(rows: DataFrame) -> DataFrame:
    """Rows scraped before the latest scrape time of all earlier files (the watermark)."""
    per_file = rows.groupBy("source_file").agg(F.max("scraped_at").alias("file_max"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_file.select("source_file", F.max("file_max").over(before).alias("watermark"))
    joined = join_dimension(rows.select("source_file", "line_no", "scraped_at"), marks, "source_file")
    late = joined.where(F.col("scraped_at") < F.col("watermark"))
    lag = F.expr("timestampdiff(SECOND, scraped_at, watermark)").cast("long")
    return late.select("source_file", "line_no", "scraped_at", "watermark", lag.alias("lag_seconds"))


# -- jobs over a data folder -------------------------------------------------


def latest_listing_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently scraped staged row for every manufacturer and model."""
    return latest_listing_rows(read_listing_rows(spark, data_dir))


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-listings table after merging every staged file in delivery order."""
    return current_listing_rows(read_listing_rows(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity-interval price history per manufacturer and model."""
    return price_history_rows(read_listing_rows(spark, data_dir))


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per manufacturer, each price weighted by the days it was valid."""
    return brand_price_index_rows(read_listing_rows(spark, data_dir))


def model_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manufacturer's models with first and last sighting and latest known specifications."""
    return model_catalogue_rows(read_listing_rows(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change between consecutive observations of a manufacturer and model."""
    return price_change_rows(read_listing_rows(spark, data_dir))


def price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moves of ten percent or more from the last price seen, in arrival order."""
    return price_alert_rows(read_listing_rows(spark, data_dir))


def daily_brand_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, distinct models and average price per manufacturer per scrape day."""
    return daily_brand_listing_rows(read_listing_rows(spark, data_dir))


def brand_snapshot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manufacturer's share of the listings of every staged file."""
    return brand_snapshot_share_rows(read_listing_rows(spark, data_dir))


def new_and_dropped_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturer-model pairs that appear or disappear between consecutive staged files."""
    return new_and_dropped_model_rows(read_listing_rows(spark, data_dir))


def late_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows that arrive after rows scraped later than them."""
    return late_listing_row_rows(read_listing_rows(spark, data_dir))


# -- the same rules in DuckDB SQL, for the test-suite --------------------------

from chargegrid.plans import sqltext as _q

_KEYED = f"""(SELECT *, {_q.fold(_q.clean('company'))} AS company_key, {_q.fold(_q.clean('model'))} AS model_key
FROM listing_rows)"""

_OBS = f"""(SELECT DISTINCT ON (source_file, line_no) company_key, model_key, scraped_at, source_file, line_no,
       {_q.parse_price(_q.clean('price_raw'))} AS price_gbp
FROM {_KEYED} WHERE company_key IS NOT NULL AND model_key IS NOT NULL
  AND {_q.parse_price(_q.clean('price_raw'))} IS NOT NULL)"""

LATEST_LISTING_PER_MODEL_SQL = f"""
SELECT company_key, model_key, r.source_file AS source_file, r.line_no AS line_no, r.scraped_at AS scraped_at,
       r.price_raw AS price_raw, r.range_raw AS range_raw FROM (
  SELECT company_key, model_key,
         arg_max({{'source_file': source_file, 'line_no': line_no, 'scraped_at': scraped_at,
                  'price_raw': {_q.clean('price_raw')}, 'range_raw': {_q.clean('range_raw')}}},
                 (scraped_at, source_file, line_no)) AS r
  FROM {_KEYED} WHERE company_key IS NOT NULL AND model_key IS NOT NULL GROUP BY company_key, model_key)
"""

UPSERT_CURRENT_LISTINGS_SQL = f"""
SELECT company_key, model_key, r.source_file AS source_file, r.line_no AS line_no, r.scraped_at AS scraped_at FROM (
  SELECT company_key, model_key,
         arg_max({{'source_file': source_file, 'line_no': line_no, 'scraped_at': scraped_at}},
                 (source_file, line_no)) AS r
  FROM {_KEYED} WHERE company_key IS NOT NULL AND model_key IS NOT NULL GROUP BY company_key, model_key)
"""

PRICE_CHANGES_SQL = f"""
SELECT company_key, model_key, scraped_at AS changed_at, prev AS old_price, price_gbp AS new_price,
       CASE WHEN prev <> 0 THEN (price_gbp - prev) / prev * 100 END AS change_pct
FROM (SELECT *, lag(price_gbp) OVER (PARTITION BY company_key, model_key ORDER BY scraped_at, source_file, line_no) AS prev
      FROM {_OBS})
WHERE prev IS NOT NULL AND prev <> price_gbp
"""

PRICE_HISTORY_SQL = f"""
WITH o AS (
  SELECT *, lag(price_gbp) OVER w AS prev, row_number() OVER w AS pos
  FROM {_OBS} WINDOW w AS (PARTITION BY company_key, model_key ORDER BY scraped_at, source_file, line_no)),
s AS (
  SELECT company_key, model_key, price_gbp, scraped_at, pos,
         lead(scraped_at) OVER w2 AS next_start, lead(pos) OVER w2 AS next_pos,
         count(*) OVER (PARTITION BY company_key, model_key) AS dummy
  FROM o WHERE prev IS NULL OR prev <> price_gbp
  WINDOW w2 AS (PARTITION BY company_key, model_key ORDER BY scraped_at, source_file, line_no)),
t AS (SELECT company_key, model_key, count(*) AS total FROM o GROUP BY ALL)
SELECT s.company_key, s.model_key, price_gbp, scraped_at AS valid_from, next_start AS valid_to,
       coalesce(next_pos, total + 1) - pos AS observations
FROM s JOIN t USING (company_key, model_key)
"""

PRICE_CHANGE_ALERTS_SQL = f"""
SELECT source_file, line_no, company_key, model_key, prev AS previous, price_gbp FROM (
  SELECT *, lag(price_gbp) OVER (PARTITION BY company_key, model_key ORDER BY source_file, line_no) AS prev FROM {_OBS})
WHERE prev > 0 AND abs(price_gbp - prev) / prev >= 0.10
"""

DAILY_BRAND_LISTINGS_SQL = f"""
SELECT CAST(scraped_at AS DATE) AS day, company_key, count(*) AS listings, count(DISTINCT model_key) AS models,
       count(price_gbp) AS priced, CAST(sum(price_gbp) AS DOUBLE) / count(price_gbp) AS avg_price
FROM (SELECT DISTINCT ON (source_file, line_no) *, {_q.parse_price(_q.clean('price_raw'))} AS price_gbp
      FROM {_KEYED}) WHERE company_key IS NOT NULL
GROUP BY ALL
"""

BRAND_SNAPSHOT_SHARE_SQL = f"""
SELECT source_file, company_key, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM {_KEYED} WHERE company_key IS NOT NULL GROUP BY source_file, company_key
"""

NEW_AND_DROPPED_MODELS_SQL = f"""
WITH p AS (SELECT DISTINCT source_file, company_key, model_key FROM {_KEYED}
           WHERE company_key IS NOT NULL AND model_key IS NOT NULL),
f AS (SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS prev_file
      FROM (SELECT DISTINCT source_file FROM listing_rows))
SELECT f.source_file, p.company_key, p.model_key, 'new' AS change
FROM f JOIN p ON p.source_file = f.source_file
WHERE f.prev_file IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p q WHERE q.source_file = f.prev_file AND q.company_key = p.company_key AND q.model_key = p.model_key)
UNION ALL
SELECT f.source_file, p.company_key, p.model_key, 'dropped' AS change
FROM f JOIN p ON p.source_file = f.prev_file
WHERE NOT EXISTS (
  SELECT 1 FROM p q WHERE q.source_file = f.source_file AND q.company_key = p.company_key AND q.model_key = p.model_key)
"""

LATE_LISTING_ROWS_SQL = """
WITH m AS (SELECT source_file, max(scraped_at) AS file_max FROM listing_rows GROUP BY source_file),
w AS (SELECT source_file, max(file_max) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM m)
SELECT r.source_file, r.line_no, r.scraped_at, w.watermark,
       CAST(floor((epoch_us(w.watermark) - epoch_us(r.scraped_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM listing_rows r JOIN w USING (source_file) WHERE r.scraped_at < w.watermark
"""
