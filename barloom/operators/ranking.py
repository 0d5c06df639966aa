"""Ranks over a whole table without moving it into one task.

A window ``row_number()`` with no partition sorts every row in a single task.
Here rows are cut into buckets at approximate quantiles of the leading order
column (a few fitted cut points), each bucket is numbered on its own, and a
small table of bucket sizes (one row per bucket) turns local numbers into
global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], lead: str,
                      out: str = "rank", buckets: int = 64) -> DataFrame:
    """1-based position of each row in ``order``; ``lead`` is the leading numeric column.

    ``order`` must sort ascending on ``lead`` first and break every tie.
    """
    probs = [i / buckets for i in range(1, buckets)]
    found = df.agg(F.percentile_approx(F.col(lead).cast("double"), probs, 10000)).first()[0]
    cuts = sorted(set(found or []))
    x = F.col(lead).cast("double")
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(x > F.lit(c), 1).otherwise(0)
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    ranked = (tagged.join(F.broadcast(offsets), "_bucket")
              .withColumn(out, (F.coalesce("_offset", F.lit(0)) + local).cast("int")))
    return ranked.drop("_bucket", "_offset")
