"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target divided by its size.  Laid end to end, these expectations form
a line; starting at one random offset, a document is taken once for every
whole number its stretch of the line crosses.  Documents lie in order of
size, so a source's taken words stay close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import free_name, read_table, saved

MAX_REPEAT = 3.0
WEIGHT_CYCLE = (5, 2, 1)
# A source's documents are numbered inside cells of similar size; a cell is
# one of this many slices of a size band, so that no task sorts a whole source.
SLICES = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, source: str = "source", cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Weights for a table with one row per source: the cycle repeats over the
    sources in code point order, the missing source last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(x)) for x in cycle])
    return sources.withColumn("weight", F.get(weights, F.pmod(place, F.lit(len(cycle)))))


def source_targets(sources: DataFrame, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to a table of ``source_size`` and ``weight`` per source.

    The targets share the sum of all sizes by weight.  A source stops at
    ``max_repeat`` times its size and the excess goes to the others by weight.
    Sources reach their stops in order of size per weight, so the level at
    which the others stand follows from running sums over that order.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stop = F.lit(max_repeat) * F.col("source_size")
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = sources.withColumn("_level", free / open_weight).withColumn("_open", F.col("_level") * F.col("weight") < stop)
    level = F.max(F.when(F.col("_open"), F.col("_level"))).over(everything)
    target = F.least(stop, F.coalesce(level * F.col("weight"), stop))
    return levelled.withColumn("target", target.cast("double")).drop("_level", "_open")


def mix_sources(docs: DataFrame, size: str, max_repeat: float = MAX_REPEAT, seed: int = 17, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to every document.

    ``size`` names the column that holds a document's size; null counts as 0.
    Rows are told apart only by their values, so repeated rows count as
    documents of their own.  A null source is a source.  A source without any
    size has target 0 and gives no copies.  Columns of ``docs`` that have one
    of the three new names are replaced.
    """
    docs = docs.drop("copies", "source_size", "target")
    own_size = F.coalesce(F.col(size), F.lit(0)).cast("long")
    totals = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(own_size).alias("source_size"))
    targets = source_targets(cycled_weights(totals), max_repeat)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 30)) / float(1 << 30)).cast("double")

    band, slice_, cell, key = (free_name(docs, x) for x in ("band", "slice", "cell_start", "mixed_source"))
    in_band, in_slice, per_word, from_ = (free_name(docs, x) for x in ("in_band", "in_slice", "rate", "offset"))
    placed = docs.withColumns(
        {
            band: F.floor(F.log2(own_size + F.lit(1)) * 16).cast("int"),
            slice_: F.pmod(F.xxhash64(F.col(id_col)), F.lit(SLICES)).cast("int"),
        }
    )
    cells = placed.groupBy(source_col, band, slice_).count()
    in_order = Window.partitionBy(source_col).orderBy(band, slice_).rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        F.col(source_col).alias(key), F.col(band).alias(in_band), F.col(slice_).alias(in_slice), F.coalesce(F.sum("count").over(in_order), F.lit(0)).alias(cell)
    )
    plan = starts.join(targets.select(F.col("source"), "source_size", "target", rate.alias(per_word), offset.alias(from_)), F.col(key).eqNullSafe(F.col("source"))).drop("source")

    within = Window.partitionBy(source_col, band, slice_).orderBy(own_size, id_col)
    place = free_name(docs, "place")
    numbered = placed.withColumn(place, F.row_number().over(within))
    joined = numbered.join(
        plan, numbered[source_col].eqNullSafe(plan[key]) & (numbered[band] == plan[in_band]) & (numbered[slice_] == plan[in_slice])
    )
    end = F.col(from_) + (F.col(cell) + F.col(place)) * F.col(per_word)
    start = F.col(from_) + (F.col(cell) + F.col(place) - 1) * F.col(per_word)
    return joined.select(*[numbered[c] for c in docs.columns], (F.floor(end) - F.floor(start)).cast("long").alias("copies"), "source_size", "target")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix takes every document, and its source's target."""
    docs = read_table(spark, sf_dir, "documents")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = mix_sources(sized, "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
