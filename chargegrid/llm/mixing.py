"""Mixing sources to target weights by temperature.

A source's weight is its share of tokens raised to an exponent between 0 (all sources
alike) and 1 (as they are), then normalised.  The exponent is found by bisection over
sums per source, so that the mixture has a target entropy, or so that no source is
repeated more often than allowed.

Weights times a token budget give how often each source is read: whole passes, and for
the rest a part of a further pass.  Documents are dealt into blocks by hash; every pass
reads a source's blocks in another order, and the partial pass takes the first blocks up
to its budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.operators.joins import join_dimension
from chargegrid.session import stored
from chargegrid.sources.tables import read_table

BLOCKS = 512
GRID = 16


def find_exponent(totals: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent nearest to 1 that meets the target, to within a millionth.

    ``totals`` has the positive ``tokens`` of each source.  ``entropy`` is the least entropy of
    the weights, as a share of that of equal weights.  ``max_repeats`` limits how much more often
    the smallest source is read than the largest; there the nearest to 0 is taken.
    """
    ends = totals.agg(F.min("tokens"), F.max("tokens"), F.count(F.lit(1))).first()
    if not ends[2] or ends[0] == ends[1]:
        return 1.0
    spread, low, high = math.log(ends[1] / ends[0]), 0.0, 1.0

    def fits(exponent: float, total: float, logs: float) -> bool:
        if max_repeats is not None:
            return (1 - exponent) * spread > math.log(max_repeats)
        return math.log(total) - exponent * logs / total >= entropy * math.log(ends[2])

    share = F.log(F.col("tokens") / F.lit(float(ends[1])))
    while high - low > 1e-6:
        # Each pass over the totals tries a whole grid of exponents.
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        sums = totals.agg(*[F.sum(x) for e in grid for x in (F.exp(share * e), F.exp(share * e) * share)]).first()
        inside = [e for i, e in enumerate(grid) if fits(e, sums[2 * i], sums[2 * i + 1])]
        if not inside:
            return low
        low, high = max(inside), min([e for e in grid if e > max(inside)], default=max(inside))
    return high if max_repeats is not None else low


def _drawn(seed: int, *columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the seed and the columns."""
    return (F.xxhash64(F.lit(seed), *columns) / F.lit(2.0**64)) + 0.5


def mix_sources(
    docs: DataFrame,
    entropy: float | None = None,
    max_repeats: float | None = None,
    budget: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` repeated or thinned out to the target weights, with ``epoch`` and ``position``.

    Give either ``entropy`` or ``max_repeats`` (see :func:`find_exponent`).  ``budget`` is the number
    of tokens (words) to mix; without one, it is just large enough that every document comes at
    least once.  Ordering by ``position`` gives the mixture: each source's blocks, in a new order in
    every ``epoch``, spread evenly over the whole.

    A source is met to within half a block, a 1024th of it.  Rows without a source are a source of
    their own.  Sources without any word have no weight and come once.  Rows that repeat an id share
    a block.  Input columns named ``epoch`` or ``position`` are replaced.
    """
    name, block, columns = "own_source", "block", [c for c in docs.columns if c not in ("epoch", "position")]
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias(name),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)).alias(block),
    )
    tokens = F.regexp_count(F.coalesce(F.col("row")[text_col], F.lit("")), F.lit(r"[^ \t-\r]+"))
    blocks = stored(keyed.groupBy(name, block).agg(F.sum(tokens).alias("tokens")), "mixing-blocks")
    totals = blocks.groupBy(name).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    exponent = find_exponent(totals, entropy, max_repeats)
    ends = totals.agg(F.sum(F.pow("tokens", F.lit(exponent))), F.max(F.pow("tokens", F.lit(1 - exponent)))).first()
    budget = budget if budget is not None else (ends[0] or 1.0) * (ends[1] or 1.0)

    passes = F.when(F.col("total") > 0, F.pow("total", F.lit(exponent - 1)) * F.lit(budget / (ends[0] or 1.0))).otherwise(F.lit(1.0))
    per_source, order = Window.partitionBy(name), Window.partitionBy(name).orderBy(_drawn(seed, F.lit("part"), name, block), block)
    planned = blocks.withColumn("total", F.sum("tokens").over(per_source)).withColumn("passes", F.round(passes, 9))
    middle = F.sum("tokens").over(order) - F.col("tokens") / 2
    extra = (middle < (F.col("passes") - F.floor("passes")) * F.col("total")).cast("int")
    plan = planned.select(name, block, "passes", (F.floor("passes") + extra).cast("int").alias("times"))

    dealt = join_dimension(keyed, plan.where("times > 0"), [name, block])
    repeated = dealt.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    position = (F.col("epoch") + _drawn(seed, "epoch", name, block)) / F.greatest("passes", "times")
    return repeated.select(*[F.col("row")[c].alias(c) for c in columns], "epoch", position.alias("position"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read when, with small sources up to four times as often as the largest."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, max_repeats=4.0).select("doc_id", "source", "epoch", "position")
