"""Mix sources to target weights by hash-threshold histograms.

Every document gets a uniform hash of its key. Sizes are summed per source
and hash bucket; a running sum over the buckets finds the one in which a
source's budget runs out, only that bucket is split further, and the result
is one hash threshold per source. Documents are then chosen by comparing
their hash with the threshold, without sorting them.

A budget seldom ends exactly at a document. A nested threshold over the
documents that still fit takes up what is left, and the one document whose
size comes nearest to the final rest is added if that reduces the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.staging import stage, without

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
# Threshold passes: what a large document leaves open, a second pass fills.
NESTED = 2
HASH_BITS = 63


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII blanks; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def rotating_weights(totals: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... for the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return totals.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def capped_targets(totals: DataFrame, max_repeats: int) -> DataFrame:
    """Share the size of all sources by weight, none above its repeat limit.

    ``totals`` has one row per source with source_size and weight. What a
    source cannot take is shared among the others by weight, so all sources
    below their limit get the same amount per unit of weight. That amount
    follows from running sums over the sources in the order in which they
    reach their limit.
    """
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (totals.withColumn("most", limit).withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", "level"))).over(everything)["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .select("source", "source_size", "target"))


def _of_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the plan columns of their source; null sources match."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return rows.join(plan, rows.source.eqNullSafe(plan.plan_source), "left").drop("plan_source")


def _crossing(sums: DataFrame, by: str) -> DataFrame:
    """Per source, the first ``by`` whose running size exceeds the room left."""
    running = Window.partitionBy("source").orderBy(by)
    return (sums.withColumn("upto", F.sum("size").over(running)).where("upto > room").groupBy("source")
            .agg(F.min(F.struct(by, (F.col("room") - F.col("upto") + F.col("size")).alias("room"))).alias("x"))
            .select("source", f"x.{by}", "x.room"))


def _thresholds(rows: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per source, the lowest hash that no longer fits its room, and the room left there.

    ``rows`` are the documents that may be taken. A source whose room takes
    all of them is absent.
    """
    bucket = F.shiftright("h", HASH_BITS - BUCKET_BITS)
    edge = stage(_crossing(_of_source(rows, rooms).groupBy("source", "room", bucket.alias("bucket"))
                           .agg(F.sum("size").alias("size")), "bucket"), "mix-edges")
    inside = _of_source(rows, edge).where(bucket == F.col("bucket"))
    cuts = _crossing(inside.groupBy("source", "room", "h").agg(F.sum("size").alias("size")), "h")
    return cuts.select("source", F.col("h").alias("cut"), F.col("room").alias("rest"))


def mix_sources(docs: DataFrame, weights=rotating_weights, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text",
                max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How many times the mix takes each document.

    Returns ``docs`` with size (words), source_size, target (words its source
    should give) and copies; columns of these names in the input are replaced.
    ``weights`` adds a weight column to one row per source. A source takes
    all its documents as often as they fit whole into its target, and fills
    the rest with documents below a hash threshold, so reruns agree.

    Null sources are one source. Null or empty texts have size 0 and take no
    room. Rows with equal ids share a hash, hence are taken together; so are
    rows with null ids. An empty table gives an empty result.
    """
    keep = without(docs, "size", "source_size", "target", "copies")
    measured = docs.select(F.struct(*keep).alias("row"), F.col(source_col).alias("source"),
                           F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1).alias("h"),
                           word_count(F.col(text_col)).alias("size"))
    rows = stage(measured.select("source", "h", "size"), "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stage(capped_targets(weights(totals), max_repeats).withColumn("whole", whole.cast("int"))
                 .withColumn("room", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    taken = F.lit(False)
    for k in range(NESTED):
        room, cut = f"room{k}", f"cut{k}"
        fits = (F.col("size") > 0) & (F.col("size") <= F.col(room))
        plan = plan.withColumnRenamed("room", room)
        open_rows = _of_source(rows, plan).where(~taken & fits).select("source", "h", "size")
        cuts = _thresholds(open_rows, plan.select("source", F.col(room).alias("room")))
        plan = stage(_of_source(plan, cuts.withColumnsRenamed({"cut": cut, "rest": "room"})), "mix-plan")
        taken = taken | F.coalesce(fits & (F.col(cut).isNull() | (F.col("h") < F.col(cut))), F.lit(False))
    miss = F.abs(F.col("room") - F.col("size"))
    fillers = (_of_source(rows, plan).where(~taken & (miss < F.col("room")))
               .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "h"))["h"].alias("filler")))
    plan = stage(_of_source(plan, fillers), "mix-plan")
    taken = taken | F.coalesce(F.col("h") == F.col("filler"), F.lit(False))
    return _of_source(measured, plan).select(
        "row.*", "size", "source_size", "target", (F.col("whole") + taken.cast("int")).alias("copies"))
