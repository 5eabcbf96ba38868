"""Distributed listing extraction: stored pages in, one row per listing card out.

Pages are parsed inside ``mapInArrow``: Spark partitions the page table, each
Python worker parses its pages one at a time and returns Arrow batches.  Only
``page_id`` and ``html`` cross into Python; every later step (cleaning,
keys, joins) is native Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.schemas import LISTING_COLUMNS, SPEC_LABEL_COLUMNS
from chargegrid.session import ship_package

PAIR_TYPE = T.ArrayType(
    T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])
)

CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("item_pos", T.IntegerType(), False),
        T.StructField("has_anchor", T.BooleanType(), False),
        *[T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS],
        T.StructField("specs", PAIR_TYPE, True),
        T.StructField("error", T.StringType(), True),
    ]
)

PAGE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("cards", T.LongType(), False),
        T.StructField("errors", T.LongType(), False),
    ]
)


# Pages turned into Python strings at a time; their cards leave as one Arrow batch.
PAGES_AT_ONCE = 32


def _few_at_a_time(batches):
    """The same rows in batches of ``PAGES_AT_ONCE``, so that a task's memory does not follow the size it is sent."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _card_batches(batches, with_pairs: bool = True):
    import pyarrow as pa

    from chargegrid.operators.html_cards import cards

    names = [f.name for f in CARD_SCHEMA.fields]
    for batch in _few_at_a_time(batches):
        cols = {n: [] for n in names}
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        for page_id, html in zip(ids, pages):
            for pos, fields, pairs, error in cards(html):
                cols["page_id"].append(page_id)
                cols["item_pos"].append(pos)
                cols["has_anchor"].append(fields is not None)
                for c in LISTING_COLUMNS:
                    cols[c].append(fields.get(c) if fields else None)
                cols["specs"].append([{"label": lab, "value": val} for lab, val in pairs] if with_pairs else None)
                cols["error"].append(error)
        yield pa.RecordBatch.from_pydict(cols, schema=_arrow_schema())


def _count_batches(batches):
    import pyarrow as pa

    from chargegrid.operators.html_cards import cards

    for batch in _few_at_a_time(batches):
        ids, counts, errors = [], [], []
        for page_id, html in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
            n = e = 0
            for _, fields, _, error in cards(html):
                n += fields is not None
                e += error is not None
            ids.append(page_id)
            counts.append(n)
            errors.append(e)
        yield pa.RecordBatch.from_pydict(
            {"page_id": ids, "cards": counts, "errors": errors},
            schema=pa.schema([("page_id", pa.int64(), False), ("cards", pa.int64(), False), ("errors", pa.int64(), False)]),
        )


def _arrow_schema():
    import pyarrow as pa

    pair = pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))
    return pa.schema(
        [
            pa.field("page_id", pa.int64(), False),
            pa.field("item_pos", pa.int32(), False),
            pa.field("has_anchor", pa.bool_(), False),
            *[pa.field(c, pa.string()) for c in LISTING_COLUMNS],
            pa.field("specs", pair),
            pa.field("error", pa.string()),
        ]
    )


def _spread(pages: DataFrame) -> DataFrame:
    """Spread page bodies over at least one task per core before parsing.

    Parsing is CPU-bound Python, so a page table stored in a few large files
    would otherwise parse on a few cores.  A large table already scans in
    many splits and is left as it is (no shuffle of page bodies).
    """
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= cores:
        return pages
    return pages.repartition(cores, "page_id")


def extract_cards(pages: DataFrame, with_pairs: bool = True) -> DataFrame:
    """Every card of every page with a body: fields, spec pairs, anchor flag and error.

    Filters on the page table (status, id ranges) should be applied before
    this call: they cannot be pushed through the Python step.  With
    ``with_pairs=False`` the ``specs`` column is NULL, which saves building
    the pair lists when only the listing columns are wanted.
    """
    ship_package(pages.sparkSession)
    bodies = _spread(pages.where(F.col("html").isNotNull()).select("page_id", "html"))
    if with_pairs:
        return bodies.mapInArrow(_card_batches, CARD_SCHEMA)
    return bodies.mapInArrow(lambda it: _card_batches(it, with_pairs=False), CARD_SCHEMA)


def listing_cards(pages: DataFrame) -> DataFrame:
    """Cards kept by extraction (have an anchor, no error): page_id, item_pos and 16 columns."""
    cards = extract_cards(pages, with_pairs=False)
    return cards.where(F.col("has_anchor") & F.col("error").isNull()).select("page_id", "item_pos", *LISTING_COLUMNS)


def card_errors(pages: DataFrame) -> DataFrame:
    """Cards whose extraction raised: page_id, item_pos and the error message."""
    return extract_cards(pages, with_pairs=False).where(F.col("error").isNotNull()).select("page_id", "item_pos", "error")


def page_card_counts(pages: DataFrame) -> DataFrame:
    """Per page with a body: how many cards extraction keeps and how many failed."""
    ship_package(pages.sparkSession)
    bodies = _spread(pages.where(F.col("html").isNotNull()).select("page_id", "html"))
    return bodies.mapInArrow(_count_batches, PAGE_COUNT_SCHEMA)


def label_column(label) -> F.Column:
    """The staging column an exact specification label fills, or NULL."""
    mapping = F.create_map(*[x for k, v in SPEC_LABEL_COLUMNS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, label)
