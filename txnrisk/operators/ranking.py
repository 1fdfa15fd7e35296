"""Exact row positions and running totals without a single-partition window.

A window with an ``orderBy`` but no ``partitionBy`` sends every row to one
task.  Instead rows are cut into ordered buckets (by value ranges or by a
hash), each bucket is ranked by its own task, and a small table of bucket
sizes gives each bucket its starting offset.  The bucket table has one row
per bucket, so its size is fixed by the bucket count chosen here and it is
safe to broadcast.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one ranking task is expected to handle comfortably.
ROWS_PER_BUCKET = 2_000_000


def bucket_count(n_rows: int) -> int:
    return max(1, math.ceil(n_rows / ROWS_PER_BUCKET))


def range_buckets(
    df: DataFrame,
    key: str,
    n_buckets: int,
    descending: bool = False,
    out: str = "_bucket",
    relative_error: float = 1e-3,
) -> DataFrame:
    """Add ``out``: a bucket id that grows with ``key`` (or falls, when
    ``descending``), from approximate quantiles of the numeric ``key``."""
    if n_buckets <= 1:
        return df.withColumn(out, F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(key, probs, min(relative_error, 0.25 / n_buckets))
    splits = [-math.inf] + sorted({c for c in cuts if c is not None and math.isfinite(c)}) + [math.inf]
    keyed = df.withColumn("_bucket_key", F.col(key).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket_d", handleInvalid="keep").transform(
        keyed
    )
    top = len(splits) - 2
    bucket = F.col("_bucket_d").cast("int")
    if descending:
        bucket = F.lit(top) - bucket
    return bucketed.withColumn(out, bucket).drop("_bucket_key", "_bucket_d")


def positions(
    df: DataFrame,
    order: list[Column],
    bucket: str = "_bucket",
    groups: list[str] | None = None,
    out: str = "position",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row by ``order`` within
    ``groups``, where ``bucket`` ascends with ``order``."""
    groups = groups or []
    sizes = df.groupBy(*groups, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, bucket).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(within))
    return (
        ranked.join(F.broadcast(offsets), [*groups, bucket])
        .withColumn(out, F.col("_offset") + F.col("_rn"))
        .drop("_offset", "_rn")
    )


def running_totals(
    df: DataFrame,
    order: list[Column],
    sums: list[str],
    bucket: str = "_bucket",
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<c>`` for each ``c`` in ``sums``: the total over all rows up
    to and including this one in ``order`` (``bucket`` ascends with it)."""
    sizes = df.groupBy(bucket).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        bucket, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    within = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.select("*", *[F.sum(c).over(within).alias(f"_w_{c}") for c in sums])
    out = out.join(F.broadcast(offsets), bucket)
    return out.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).alias(f"{prefix}{c}") for c in sums]
    )
