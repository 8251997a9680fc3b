"""Order statistics per group: exact medians and sketch-based quantiles.

An exact median needs each value's rank within its group. Collecting a
group's values into one task fails when one group holds most rows, so
ranks are computed the distributed way: range-partition by (group, value),
checkpoint, and combine per-partition counts (one small row per partition
and group) into offsets. Only the one or two rows at the middle ranks are
then picked out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.joins import bounded_broadcast
from cohortlake.session import checkpoint_root

_POSITION_MASK = (1 << 33) - 1


def ranked_within_groups(df: DataFrame, group_cols: Sequence[str], value_col: str,
                         num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows (group, value, ``_rank``) ranked 1..n per group by ascending value.

    Also returns the per-(partition, group) summary with each group's total
    ``_n``. Equal values get distinct consecutive ranks.
    """
    g = list(group_cols)
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (df.select(*g, value_col)
              .repartitionByRange(n_parts, *[F.col(c).asc() for c in g], F.col(value_col).asc())
              .sortWithinPartitions(*g, value_col))
    fixed = ranged.checkpoint(eager=True)
    pos = (fixed.withColumn("_p", F.spark_partition_id())
           .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))))
    per_part = pos.groupBy("_p", *g).agg(F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*g).orderBy("_p")
    per_part = (per_part
                .withColumn("_before", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0)))
                .withColumn("_n", F.sum("_c").over(Window.partitionBy(*g))))
    per_part = per_part.checkpoint(eager=True)
    small = bounded_broadcast(per_part.select(
        F.col("_p").alias("_sp"), *[F.col(c).alias(f"_sg{i}") for i, c in enumerate(g)],
        "_before", "_first", "_n"))
    cond = [F.col("_p") == F.col("_sp")] + [F.col(c).eqNullSafe(F.col(f"_sg{i}")) for i, c in enumerate(g)]
    ranked = (pos.join(small, cond)
              .select(*g, value_col,
                      (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("_rank"), "_n"))
    return ranked, per_part


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 out_col: str = "median_value") -> DataFrame:
    """Median of ``value_col`` per group: the middle value, or the mean of the two middle ones.

    NULL values are ignored; groups without values are absent.
    """
    g = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull())
    ranked, _ = ranked_within_groups(vals, g, value_col)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = ranked.where((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*g).agg(F.avg(value_col).alias(out_col))


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probabilities: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles per group with rank error at most n / ``accuracy``.

    ``percentile_approx`` keeps a mergeable summary per group and partition,
    so the work is spread with partial aggregation.
    """
    q = F.percentile_approx(value_col, list(probabilities), accuracy)
    out = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("long").alias("n_values"), q.alias("_q"))
    return out.select(*group_cols, "n_values",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
