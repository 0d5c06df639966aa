"""Mixing of sources to token targets by entropy balancing.

Every document gets a rate: how often the mix takes it, 0 to ``most`` times. Of all rates
that meet each source's target of tokens, the ones nearest to "everything once" in relative
entropy are exponential in the document's size, ``least(most, exp(tilt * size))``, with one
tilt per source. The tilts solve the convex dual by Newton steps, each an aggregation over
the sizes' histogram. Rates then become whole copies.

Everything here is DataFrame expressions. Work after the first count is on the histogram,
which has a row per source and distinct size, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .graph import sized

#: Documents of one source and size that one task numbers, about.
GROUP_ROWS = 1_000_000
#: Newton steps in one job, and the relative error at which they end.
STEPS_A_JOB = 6
TOLERANCE = 1e-6


def word_count(text: str | Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; null has 0."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_key(source: str = "source") -> Column:
    """The source as text that is never null, so that null is a source like any other."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def shared_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2) -> DataFrame:
    """``sizes`` (key, size: a source's tokens) with target: what the mix takes of each.

    The targets add up to ``share`` of all tokens. Sources in order of their name, null last,
    get shares by ``weights``, repeated; none gets more than ``most`` times what it has, and
    what that leaves over goes to the others by weight. That is a common level: each source
    gets its weight times the level, or its limit. The level is the largest quotient of what
    is left and the weights left, taken in the order in which sources reach their limit."""
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (place % len(weights) + 1).cast("int"))
    total = Window.partitionBy()
    before = Window.orderBy(F.col("size") / F.col("weight"), "key").rowsBetween(
        Window.unboundedPreceding, -1)
    left = share * F.sum("size").over(total) - most * F.coalesce(F.sum("size").over(before),
                                                                 F.lit(0))
    weights_left = F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before),
                                                            F.lit(0))
    return (sizes.withColumn("weight", weight).withColumn("level", left / weights_left)
            .withColumn("level", F.max("level").over(total))
            .withColumn("target", F.least(most * F.col("size"), F.col("weight") * F.col("level")))
            .select("key", "size", "target"))


def _newton(sizes: DataFrame, tilts: DataFrame, most: float) -> DataFrame:
    """One Newton step of every source's tilt, or a halving where it leaves the bracket."""
    rate = F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(50.0))))
    tokens = F.col("n") * F.col("size") * rate
    slope = F.when(rate < most, tokens * F.col("x")).otherwise(0.0)
    now = (sizes.join(tilts, "key").withColumn("x", F.col("size") / F.col("mean"))
           .groupBy("key", "target", "mean", "tilt", "low", "high")
           .agg(F.sum(tokens).alias("tokens"), F.sum(slope).alias("slope")))
    over = F.col("tokens") > F.col("target")
    low = F.when(over, F.col("low")).otherwise(F.col("tilt"))
    high = F.when(over, F.col("tilt")).otherwise(F.col("high"))
    step = F.col("tilt") - F.try_divide(F.col("tokens") - F.col("target"), F.col("slope"))
    done = F.abs(F.col("tokens") - F.col("target")) <= TOLERANCE * F.col("target")
    return (now.withColumn("low2", low).withColumn("high2", high).withColumn("step", step)
            .select("key", "target", "mean",
                    F.when(done, F.col("tilt"))
                    .when((F.col("step") > F.col("low2")) & (F.col("step") < F.col("high2")),
                          F.col("step"))
                    .otherwise((F.col("low2") + F.col("high2")) / 2).alias("tilt"),
                    F.col("low2").alias("low"), F.col("high2").alias("high"),
                    done.alias("done")))


def balance(sizes: DataFrame, targets: DataFrame, most: float = 2) -> DataFrame:
    """(key, target, mean, tilt) that meets the targets. ``sizes``: key, size, n."""
    spark = sizes.sparkSession
    means = sizes.where("size > 0").groupBy("key").agg(
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("size").alias("least"))
    # beyond these tilts even the smallest document is taken most times, or not at all
    bound = 50.0 * F.col("mean") / F.col("least")
    tilts = targets.join(means, "key").select(
        "key", "target", "mean", F.lit(0.0).alias("tilt"), (-bound).alias("low"),
        bound.alias("high"), F.lit(False).alias("done"))
    for _ in range(20):
        for _ in range(STEPS_A_JOB):
            tilts = _newton(sizes, tilts.drop("done"), most)
        tilts = materialize(spark, tilts, "tilts")
        if not tilts.where("NOT done").limit(1).count():
            break
    return tilts.select("key", "target", "mean", "tilt")


def _corrected(groups: DataFrame, most: int) -> DataFrame:
    """Copies moved in one group per source: the largest documents that the source's missing
    or excess tokens still hold."""
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(
        Window.partitionBy("key"))
    groups = groups.withColumn("missing", missing)
    room = F.when(F.col("missing") > 0, most * F.col("n") - F.col("copies")).otherwise(
        F.col("copies"))
    fits = F.floor(F.abs("missing") / F.col("size"))
    groups = groups.withColumn("moved", F.least(room, fits))
    chosen = F.max(F.when(F.col("moved") > 0, F.struct("size", "bucket"))).over(
        Window.partitionBy("key"))
    own = F.coalesce(F.struct("size", "bucket") == chosen, F.lit(False))
    return groups.withColumn("copies", F.when(own, F.col("copies") + F.signum("missing")
                                              .cast("long") * F.col("moved"))
                             .otherwise(F.col("copies"))).drop("missing", "moved")


def mix(rows: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        most: int = 2) -> DataFrame:
    """``rows`` (doc_id, source, size) with source_size, target, copies and taken.

    copies, 0 to ``most``, says how often the mix takes a document; taken = copies * size.
    Each source's taken tokens come within about its smallest document of its target, if it
    has documents of many sizes. Copies go to a source's documents of one size in order of a
    hash, so reruns agree. Empty documents, and all of a source without tokens, have 0 copies.
    Repeated rows are documents of their own. Other columns stay; ``rows`` is read several
    times, so it should be a written table."""
    spark = rows.sparkSession
    own = [c for c in rows.columns if c not in ("source_size", "target", "copies", "taken")]
    rows = rows.select("doc_id", "size", source_key().alias("key"), F.struct(*own).alias("row"))
    buckets = -(-rows.count() // GROUP_ROWS) or 1
    order = F.xxhash64(F.col("doc_id"), F.lit(17))
    rows = rows.withColumn("order", order).withColumn("bucket", F.expr(f"pmod(order, {buckets}L)"))
    groups = materialize(spark, rows.groupBy("key", "size", "bucket").agg(F.count("*").alias("n")),
                         "sizes")
    totals = groups.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("size"))
    targets = materialize(spark, shared_targets(totals, weights, share, most), "targets")
    tilts = balance(groups.groupBy("key", "size").agg(F.sum("n").alias("n")),
                    targets.select("key", "target"), most)

    rate = F.least(F.lit(float(most)),
                   F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0))))
    upto = Window.partitionBy("key").orderBy("size", "bucket")
    whole = F.floor(F.round(F.sum(F.col("n") * rate).over(upto), 6) + 0.5)
    copies = (groups.where("size > 0").join(tilts, "key").withColumn("whole", whole)
              .withColumn("copies", F.col("whole") - F.lag("whole", 1, 0).over(upto))
              .select("key", "size", "bucket", "n", "target",
                      F.least("copies", most * F.col("n")).alias("copies")))
    for _ in range(4):
        copies = _corrected(copies, most)
    copies = materialize(spark, copies.select("key", "size", "bucket", "n", "copies"), "copies")

    place = F.row_number().over(Window.partitionBy("key", "size", "bucket").orderBy("order", "doc_id"))
    each = F.floor(F.col("copies") / F.col("n")) + F.when(
        F.col("place") <= F.col("copies") % F.col("n"), 1).otherwise(0)
    totals = targets.select("key", F.col("size").alias("source_size"), "target")
    return (rows.withColumn("place", place)
            .join(sized(copies), ["key", "size", "bucket"], "left")
            .withColumn("copies", F.coalesce(each, F.lit(0)).cast("long"))
            .join(sized(totals), "key")
            .select("row.*", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
