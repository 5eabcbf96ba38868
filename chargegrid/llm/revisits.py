"""Web archive revisits: "not modified" answers resolved to the page they stand for.

A crawler that asks again for an unchanged page stores a revisit record without a body.
Its content is the latest full response captured earlier under the same canonical
address, if the validators agree; of the revisit's headers, those that a "304 Not
Modified" may update replace the stored ones.

This is an as-of join without gathering an address in one task: a busy address's
captures are cut by hour, each slice looks back within itself, and a summary with one
row per address and hour carries the last full response over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer updates in the stored response (RFC 9110, section 15.4.5, and RFC 9111, section 3.2).
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
# Query parameters that say where a visitor came from, not which page is meant.
TRACKING = "ref|fbclid|gclid|utm_[a-z]+"


def _plain_characters(text: Column) -> Column:
    """Decode percent codes of letters, digits and ``-._~``, which never need one; write the others in capitals."""

    def plain(part: Column) -> Column:
        code = F.upper(part.substr(1, 2))
        char = F.char(F.conv(code, 16, 10).cast("int"))
        shown = F.when(char.rlike(r"^[A-Za-z0-9._~-]$"), char).otherwise(F.concat(F.lit("%"), code))
        return F.when(code.rlike("^[0-9A-F]{2}$"), F.concat(shown, part.substr(F.lit(3), F.length(part)))).otherwise(F.concat(F.lit("%"), part))

    parts = F.split(text, "%")
    decoded = F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), plain), ""))
    return F.when(text.contains("%"), decoded).otherwise(text)


def _without_dots(path: Column) -> Column:
    """Follow ``.`` and ``..`` in a path."""
    nothing = F.array().cast("array<string>")

    def step(done: Column, name: Column) -> Column:
        up = F.when(F.size(done) > 1, F.slice(done, 1, F.size(done) - 1)).otherwise(done)
        return F.when(name == ".", done).when(name == "..", up).otherwise(F.concat(done, F.array(name)))

    followed = F.array_join(F.aggregate(F.split(path, "/"), nothing, step), "/")
    return F.when(path.contains("/."), followed).otherwise(path)


def canonical_url(url: Column) -> Column:
    """One spelling for all addresses of a page.

    Decodes characters that need no code and follows dots in the path.  Drops the scheme, user, ``www.``, default port, fragment, tracking parameters, index page and
    last slash; lower-cases the host and sorts the other parameters.
    """
    rest = _plain_characters(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", ""))
    host = F.lower(F.regexp_extract(rest, r"^(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(host, r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(_without_dots(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)), r"(/index\.html?)?/*$", "")
    query = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    wanted = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(wanted) > 0, F.concat(F.lit("?"), F.array_join(wanted, "&"))).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Headers by lower-case name; the last of several with one name counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(
        names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"])
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: what it refers to, whether that holds, and the merged headers.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``, ``headers`` (a map) and ``digest``;
    status 304 marks a revisit and 200 a full response, and other rows are passed over.  Returns
    ``(record_id, page, captured_at, refers_to, outcome, headers, digest)``.

    ``outcome`` is ``resolved``, ``changed`` if a validator that both records have (entity tag, else
    modification date, else digest) differs or they share none, or ``missing`` without an
    earlier response; only resolved revisits get headers and digest.  A response captured at
    the same moment counts as earlier; of several at one moment the greatest ``record_id``
    counts.  Revisits without an address or time are ``missing``.  Repeated rows each give a row.
    """
    slices, hour = ["page", "hour"], F.date_trunc("hour", "captured_at")
    records = captures.where(F.col("status").isin(200, 304)).select(
        "record_id",
        canonical_url(F.col("url")).alias("page"),
        "captured_at",
        hour.alias("hour"),
        (F.col("status") == 304).alias("revisit"),
        _lowered(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"),
        "digest",
    )
    placed = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(~F.col("revisit"), F.struct("record_id", "headers", "digest"))
    back = Window.partitionBy(*slices).orderBy("captured_at", "revisit", "record_id")
    within = records.where(placed).withColumn("here", F.last(response, ignorenulls=True).over(back))

    order = F.struct("captured_at", "record_id")
    ends = records.where(placed & ~F.col("revisit")).groupBy(*slices).agg(F.max_by(response, order).alias("last"))
    hours = records.where(placed & F.col("revisit")).select(*slices).distinct().withColumn("last", F.lit(None).cast(ends.schema["last"].dataType))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ends.unionByName(hours)
        .groupBy(*slices)
        .agg(F.first("last", ignorenulls=True).alias("last"))
        .select(*slices, F.last("last", ignorenulls=True).over(before).alias("earlier"))
    )
    found = within.where("revisit").join(carried, slices, "left").withColumn("stored", F.coalesce("here", "earlier"))
    lost = records.where(F.col("revisit") & ~placed).withColumn("stored", F.lit(None).cast(found.schema["stored"].dataType))
    columns = ["record_id", "page", "captured_at", "headers", "digest", "stored"]
    revisits = found.select(*columns).unionByName(lost.select(*columns))

    def same(name: str) -> Column:
        return F.col("headers")[name] == F.col("stored.headers")[name]

    # A "304 Not Modified" answer compares entity tags weakly: the mark of a weak one does not count.
    tags = [F.regexp_replace(F.col(f"{side}headers")["etag"], "^W/", "") for side in ("", "stored.")]
    valid = F.coalesce(tags[0] == tags[1], same("last-modified"), F.col("digest") == F.col("stored.digest"), F.lit(False))
    outcome = F.when(F.col("stored").isNull(), "missing").when(valid, "resolved").otherwise("changed")
    updates = F.map_filter("headers", lambda name, _: name.isin(PERMITTED))
    kept = F.map_filter("stored.headers", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "record_id",
        "page",
        "captured_at",
        F.col("stored.record_id").alias("refers_to"),
        "outcome",
        F.when(resolved, F.map_concat(kept, updates)).alias("headers"),
        F.when(resolved, F.col("stored.digest")).alias("digest"),
    )
