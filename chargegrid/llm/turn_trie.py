"""The tree of shared beginnings of conversations, found with SQL's ROLLUP.

A conversation's turns stand in columns, one for each position.  ROLLUP over these columns
groups conversations by their first turn, by their first two, and so on, all in one query;
each group is a node of the tree, and grouping_id tells its depth.  A long conversation goes
on in further rows, each keyed by the node that the row before it ends at.

Sums over whole subtrees need no walk.  Every node belongs to its smallest conversation, so a
conversation owns the lower end of its path.  The total of a subtree is what all its members
own, less what the smallest of them owns above it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.session import ship_package, stored

SLOTS = 8
SLICE = 1024
NODE = ["depth", "hash_a", "hash_b"]
LISTED = "depth long, hash_a long, hash_b long, first long, ids string"
DIGESTS = "depth long, hash_a long, hash_b long, ends_sha256 string"


def _before(rows: DataFrame, key: str, part: Column, order: list[Column], **values: tuple) -> DataFrame:
    """Add running totals of each key's earlier rows; ``values`` are (column, aggregate function, combination).

    ``part`` must not decrease along ``order``.  Each part of a key is summed up by itself, and the
    parts' totals are carried over, so no task orders all rows of a long key.
    """
    own = rows.withColumn("_part", part)
    inside = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = own.groupBy(key, "_part").agg(*[agg(v).alias(n) for n, (v, agg, _) in values.items()])
    carried = totals.select(key, "_part", *[agg(n).over(earlier).alias(f"_{n}") for n, (_, agg, _) in values.items()])
    local = own.select(*own.columns, *[agg(v).over(inside).alias(n) for n, (v, agg, _) in values.items()])
    zero = F.lit(0).cast("long")
    sums = [join(F.coalesce(n, zero), F.coalesce(f"_{n}", zero)).alias(n) for n, (_, _, join) in values.items()]
    return local.join(carried, [key, "_part"]).select(*rows.columns, *sums)


def _plus(a: Column, b: Column) -> Column:
    return a + b


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def turn_rows(turns: DataFrame) -> DataFrame:
    """Conversations as rows of ``SLOTS`` turns each, with the node at which each row starts.

    A turn is two 64-bit hashes of its position, role and text, and its number of words.  A node is the
    exclusive or of the hashes of all turns on its path.
    """
    n = F.lit(SLOTS)
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(2**62)))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = _before(said, "conv_id", part, order, place=(F.lit(1), F.sum, _plus)).select(
        "conv_id",
        F.floor(F.col("place") / n).alias("block"),
        (F.col("place") % n).alias("slot"),
        F.xxhash64("place", "role", "text").alias("a"),
        F.xxhash64("text", "role", "place").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    slots = [F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{c}{i}") for i in range(SLOTS) for c in ("a", "b", "words")]
    whole = [F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count(F.lit(1)).alias("size")]
    rows = placed.groupBy("conv_id", "block").agg(*slots, *whole)
    keys = {f"key_{x}": (F.col(x), F.bit_xor, _xor) for x in "ab"}
    keyed = _before(rows, "conv_id", F.floor(F.col("block") / SLICE), [F.col("block")], **keys)
    packed = [F.when(F.col(f"a{i}").isNotNull(), F.struct(f"a{i}", f"b{i}", f"words{i}")) for i in range(SLOTS)]
    turn = "struct<a:long,b:long,words:long>"
    return keyed.select("conv_id", "block", "key_a", "key_b", "a", "b", "size", *[t.cast(turn).alias(f"t{i}") for i, t in enumerate(packed)])


def _nodes(rows: DataFrame, totals: str) -> DataFrame:
    """``totals`` for every node: its depth, hashes, its parent's hashes and its last turn's words come with them."""
    slots = ", ".join(f"t{i}" for i in range(SLOTS))
    rolled = rows.sparkSession.sql(
        f"""SELECT block, key_a, key_b, {slots}, {SLOTS} - bit_count(grouping_id()) AS used, {totals}
            FROM {{rows}} GROUP BY block, key_a, key_b, ROLLUP ({slots})""",
        rows=rows,
    )
    turns = F.array(*[f"t{i}" for i in range(SLOTS)])
    last = F.get(turns, F.col("used").cast("int") - 1)
    # A row that ends before a column has no node there; the start of a later row is a node already.
    real = rolled.withColumn("last", last).where("last IS NOT NULL OR (block = 0 AND used = 0)")

    def path(x: str, skipped: int) -> Column:
        """The hash of a node's path, without its last ``skipped`` turns."""
        out = F.col(f"key_{x}")
        for i in range(SLOTS):
            out = F.when(F.col("used") - skipped > i, out.bitwiseXOR(F.col(f"t{i}")[x])).otherwise(out)
        return out

    names = [c for c in rolled.columns if c not in ("block", "key_a", "key_b", "used", *slots.split(", "))]
    depth = (F.col("block") * SLOTS + F.col("used")).cast("long").alias("depth")
    hashes = [path(x, s).alias(f"{name}_{x}") for name, s in (("hash", 0), ("parent", 1)) for x in "ab"]
    return real.select(depth, *hashes, F.coalesce("last.words", F.lit(0)).alias("words"), *names)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each node, written out in long strings."""
    for batch in batches:
        rows = zip(*[batch.column(c).to_pylist() for c in (*NODE, "conv_id")])
        out = [(*node, ids[0], ",".join(map(str, ids))) for node, own in itertools.groupby(rows, lambda r: r[:3]) for ids in [[r[3] for r in own]]]
        if out:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], [*NODE, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, fed with one string after another."""
    strings = (r for batch in batches for i in range(len(batch)) for r in zip(*[c.to_pylist() for c in batch.slice(i, 1).columns]))
    for node, own in itertools.groupby(strings, lambda r: r[:3]):
        digest = hashlib.sha256(next(own)[4].encode())
        for r in own:
            digest.update(b"," + r[4].encode())
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """A digest of the ids that end at each node, in order.

    A digest can only be fed from start to end, so ids are sorted and written out in all tasks first,
    and the last step reads few long strings even for a node where very many conversations end.
    """
    ordered = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    listed = ordered.mapInArrow(_listed, LISTED)
    return listed.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digests, DIGESTS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ``conv_id`` values
    that have no turns.  Returns for each node ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or below it), ``saved_tokens`` (words that
    need not be read again if every node at or below it is read once) and ``ends_sha256`` (a digest of the
    conversations that end there).

    Turns are ordered by ``turn``, nulls first, and equal numbers by role and text; repeated rows are turns of
    their own.  A null role or text is empty.  Turns without a conversation are left out, and other columns are
    not read.  Without conversations there is no node.
    """
    ship_package(turns.sparkSession)
    slots = [f"t{i}" for i in range(SLOTS)]
    rows = turn_rows(turns)
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        bare = named.join(turns.select(F.col("conv_id").cast("long")), "conv_id", "left_anti")
        zeros = [F.lit(0).cast("long").alias(c) for c in ("block", "key_a", "key_b", "a", "b", "size")]
        rows = rows.unionByName(bare.select("conv_id", *zeros, *[F.lit(None).cast(rows.schema[s].dataType).alias(s) for s in slots]))
    rows = stored(rows, "turn-rows")

    found = stored(_nodes(rows, "count(1) AS n_convs, min(conv_id) AS conv_id"), "trie-nodes")
    parents = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("hash_a"), F.col("parent_b").alias("hash_b"))
    nodes = found.join(parents.agg(F.count(F.lit(1)).alias("n_children")), NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    own = {"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}
    nodes = stored(nodes.select("*", *[v.alias(n) for n, v in own.items()]), "trie-parents")

    above = {f"{n}_above": (F.col(n), F.sum, _plus) for n in own}
    chains = _before(nodes, "conv_id", F.floor(F.col("depth") / SLICE), [F.col("depth")], **above)
    owned = nodes.groupBy("conv_id").agg(*[F.sum(n).alias(n) for n in own])
    members = rows.join(owned, "conv_id", "left")
    below = _nodes(members, "sum(coalesce(leaf, 0)) AS leaf_all, sum(coalesce(saved, 0)) AS saved_all").select(*NODE, "leaf_all", "saved_all")

    ends = rows.groupBy("conv_id").agg(F.sum("size").alias("depth"), F.bit_xor("a").alias("hash_a"), F.bit_xor("b").alias("hash_b"))
    parent = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("parent_a"), F.col("hash_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    joined = chains.join(below, NODE).join(_end_digests(ends), NODE, "left").join(parent, ["depth", "parent_a", "parent_b"], "left")
    return joined.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        (F.col("leaf_all") - F.col("leaf_above")).alias("n_leaves"),
        (F.col("saved_all") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
