"""Entity resolution over manufacturer and model names, and near-duplicate pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.text import _whitespace_class, clean_cell, fold, is_blank
from chargegrid.operators.extract import listing_cards
from chargegrid.operators.graph import connected_components, star_edges
from chargegrid.operators.joins import join_dimension
from chargegrid.plans.silver import company_key, manufacturers, model_key
from chargegrid.session import stored
from chargegrid.sources.tables import read_bronze, read_listing_rows, read_pages


def manufacturer_component_rows(bronze: DataFrame) -> DataFrame:
    """Manufacturers linked, directly or through others, by sharing a model key.

    Each model key links its manufacturers as a star around the least one,
    so a model shared by many brands adds one edge per brand, not per pair.
    """
    dim = manufacturers(bronze).select("company_key", "manufacturer_name")
    links = bronze.where(~is_blank("company") & F.col("model").isNotNull()).select(
        company_key().alias("company_key"), model_key().alias("model_key")
    ).distinct()
    named = join_dimension(links, dim, "company_key").select("model_key", F.col("manufacturer_name").alias("vertex"))
    edges = star_edges(named, "model_key", "vertex")
    vertices = dim.select(F.col("manufacturer_name").alias("vertex"), F.col("manufacturer_name").alias("label"))
    comps = connected_components(vertices, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("manufacturer_name"), "component", "size"
    )


def _name_fold(c):
    ws = _whitespace_class()
    return F.regexp_replace(fold(c), f"{ws}+", " ")


def name_resolution_rows(rows: DataFrame) -> DataFrame:
    """Spellings grouped transitively when their folded forms are one edit apart.

    Candidate links come from deletion neighbourhoods: two folded forms are
    one insertion, deletion or substitution apart exactly when one equals the
    other with one character deleted, or both give the same string when the
    same position is deleted.  Members sharing such a key are linked as a
    star, so no pair enumeration is needed and the work is linear in the
    total name length.
    """
    spelled = rows.select(clean_cell("company").alias("spelling")).where(F.col("spelling").isNotNull())
    spellings = spelled.groupBy("spelling").agg(F.count(F.lit(1)).alias("rows"))
    forms = spellings.select("spelling", "rows", _name_fold("spelling").alias("form"))
    distinct_forms = forms.select("form").distinct()
    # (variant, position) keys: the form itself at position -1, and every
    # single-character deletion at its position.
    deletions = distinct_forms.select(
        "form", F.explode(F.sequence(F.lit(0), F.greatest(F.length("form") - 1, F.lit(0)))).alias("pos")
    ).where(F.length("form") > 0)
    deleted = deletions.select(
        "form",
        F.concat(F.substring("form", 1, F.col("pos")), F.expr("substring(form, pos + 2)")).alias("variant"),
        "pos",
    )
    same_pos = star_edges(deleted.select(F.concat_ws("\u0000", "variant", F.col("pos").cast("string")).alias("g"), F.col("form")), "g", "form")
    exact = distinct_forms.select(F.col("form").alias("variant"), F.col("form").alias("whole"))
    inserted = deleted.join(exact, "variant").select(F.col("form").alias("src"), F.col("whole").alias("dst"))
    edges = same_pos.unionByName(inserted)
    vertices = distinct_forms.select(F.col("form").alias("vertex"), F.col("form").alias("label"))
    comps = connected_components(vertices, edges)
    grouped = forms.join(comps.withColumnRenamed("vertex", "form"), "form")
    canon = grouped.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("rows"), F.col("spelling"))).alias("canonical")
    )
    return grouped.join(canon, "component").select("spelling", "canonical", "rows")


def page_key_sets(pages: DataFrame) -> DataFrame:
    """``(page_id, element)``: distinct (company, model) keys listed by each good fetch."""
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    cards = listing_cards(ok).select(
        "page_id", fold(clean_cell("company")).alias("ck"), fold(clean_cell("model")).alias("mk")
    )
    return cards.where(F.col("ck").isNotNull() & F.col("mk").isNotNull()).select(
        "page_id", F.concat_ws("\u0001", "ck", "mk").alias("element")
    ).distinct()


def near_duplicate_page_rows(pages: DataFrame, threshold: float = 0.8, bands: int = 25, rows_per_band: int = 5) -> DataFrame:
    """Pairs of fetches whose key sets have Jaccard similarity of at least ``threshold``.

    Fetches with equal sets are compared once, through the least of them: a page fetched all year takes
    part as its distinct contents.  MinHash signatures (``bands * rows_per_band`` hash functions) are banded;
    sets agreeing on any band become candidates, and their exact Jaccard similarity is computed.  With 25
    bands of 5, a pair at 0.8 is missed with probability below 1e-4 and a pair at 0.9 below 1e-10.
    """
    per_page = page_key_sets(pages).groupBy("page_id").agg(F.sort_array(F.collect_set("element")).alias("elements"))
    per_page = stored(per_page.withColumn("digest", F.sha2(F.array_join("elements", "\u0002"), 256)), "page-sets")
    # The least fetch stands for all with its digest; grouping combines map-side, so many copies cost nothing.
    standing = per_page.groupBy("digest").agg(F.min("page_id").alias("set_id"))
    members = join_dimension(per_page.select("page_id", "digest"), standing, "digest").select("set_id", "page_id")
    sets = per_page.join(standing.select(F.col("set_id").alias("page_id")), "page_id").select(F.col("page_id").alias("set_id"), "elements")
    # Each element's text is hashed once; the other hash functions start from that number.
    hashed = sets.select("set_id", F.explode("elements").alias("element")).select("set_id", F.xxhash64("element").alias("h"))
    k = bands * rows_per_band
    signed = hashed.groupBy("set_id").agg(*[F.min(F.xxhash64(F.lit(i), "h")).alias(f"h{i}") for i in range(k)])
    band_keys = [F.xxhash64(*[f"h{b * rows_per_band + j}" for j in range(rows_per_band)]) for b in range(bands)]
    buckets = signed.select("set_id", F.posexplode(F.array(*band_keys)).alias("band", "sig"))
    a = buckets.withColumnRenamed("set_id", "a")
    b = buckets.withColumnRenamed("set_id", "b")
    candidates = a.join(b, ["band", "sig"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    both = candidates.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
    similarity = F.size(F.array_intersect("in_a", "in_b")) / F.size(F.array_union("in_a", "in_b"))
    linked = both.select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    linked = linked.unionByName(sets.select(F.col("set_id").alias("a"), F.col("set_id").alias("b"), F.lit(1.0).alias("similarity")))
    pairs = linked.join(members.toDF("a", "page_a"), "a").join(members.toDF("b", "page_b"), "b")
    # Within one set, every pair would come up in both orders and with itself.
    pairs = pairs.where((F.col("a") != F.col("b")) | (F.col("page_a") < F.col("page_b")))
    return pairs.select(
        F.least("page_a", "page_b").alias("page_id_a"), F.greatest("page_a", "page_b").alias("page_id_b"), "similarity"
    )


# -- jobs over a data folder -------------------------------------------------


def manufacturer_model_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturers grouped by shared model names, transitively."""
    return manufacturer_component_rows(read_bronze(spark, data_dir))


def manufacturer_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant company spellings resolved to one canonical spelling."""
    return name_resolution_rows(read_listing_rows(spark, data_dir))


def near_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of successful fetches listing nearly the same vehicles."""
    return near_duplicate_page_rows(read_pages(spark, data_dir))
