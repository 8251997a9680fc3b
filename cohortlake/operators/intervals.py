"""Interval merging, runs and predecessors per group, without hot windows.

A window partitioned by person puts all of one person's rows in one task;
a person (or a concept) that holds a large share of the rows would stall the
job. These operators work at day grain instead:

- ``merge_intervals`` first aggregates rows per (group, start day), with
  partial aggregation, so the window that finds the merge points holds at
  most one row per group and calendar day.
- ``runs`` and ``previous_in_order`` split each group into (group, day)
  chunks, order rows inside a chunk, and carry the chunk boundaries with a
  window over per-chunk summaries (again one row per group and day).
- ``intervals_in_force`` counts intervals per cell of days instead of
  comparing them with days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.joins import join_null_safe


def _day_sequences(df: DataFrame, g: list[str], start: str, end: str, gap_days: int,
                   weight: str | None = None) -> DataFrame:
    """Per (group, start day): largest end, row count (or sum of ``weight``) and merged-interval number."""
    n = F.sum(weight) if weight else F.count("*")
    days = df.groupBy(*g, start).agg(F.max(end).alias("_end"), n.alias("_n"))
    w = Window.partitionBy(*g).orderBy(start)
    before = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col(start) > F.date_add(before, gap_days)), 1).otherwise(0)
    return (days.withColumn("_open", opens)
            .withColumn("_seq", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_open"))


def merge_intervals(df: DataFrame, group_cols: Sequence[str], start: str, end: str,
                    gap_days: int, count_col: str = "n_merged", weight: str | None = None) -> DataFrame:
    """Merge intervals per group that overlap or lie at most ``gap_days`` apart.

    ``start`` and ``end`` are date columns with ``end >= start``. Ordered by
    start, an interval joins the current merged interval when its start is at
    most the largest end so far plus ``gap_days``; nested intervals stay
    inside. Returns one row per merged interval: the group columns, ``start``
    (least start), ``end`` (largest end) and ``count_col`` (rows merged,
    repeats included; with ``weight`` the sum of that column, so intervals that
    were merged before can be merged with new ones).

    Rows sharing a start day always merge with each other (the first of them
    ends no earlier than that day), so per-day aggregation loses nothing.
    """
    g = list(group_cols)
    numbered = _day_sequences(df, g, start, end, gap_days, weight)
    return (numbered.groupBy(*g, "_seq")
            .agg(F.min(start).alias(start), F.max("_end").alias(end),
                 F.sum("_n").cast("long").alias(count_col))
            .drop("_seq"))


def label_merged_intervals(df: DataFrame, group_cols: Sequence[str], start: str, end: str,
                           gap_days: int, out_col: str) -> DataFrame:
    """Add ``out_col``: the number (from 1 per group) of each row's merged interval.

    Rows find their interval by an equi-join on (group, start day) with the
    per-day table, so no row is paired with other rows of its group.
    """
    g = list(group_cols)
    seqs = _day_sequences(df, g, start, end, gap_days).select(*g, start, F.col("_seq").alias(out_col))
    return join_null_safe(df, seqs, [*g, start])


def _chunked(df: DataFrame, group_cols: Sequence[str], day: str, order_cols: Sequence[str]):
    g = list(group_cols)
    inner = Window.partitionBy(*g, day).orderBy(*order_cols)
    chunks = Window.partitionBy(*g).orderBy(day)
    return g, inner, chunks


def previous_in_order(df: DataFrame, group_cols: Sequence[str], day: str,
                      order_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row just before, per group.

    Rows are ordered by ``order_cols``, whose first column must fall on the
    calendar day ``day`` (so chunks by day are in order). The first row of a
    group gets NULL.
    """
    g, inner, chunks = _chunked(df, group_cols, day, order_cols)
    rows = (df.withColumn("_pos", F.row_number().over(inner))
            .withColumn("_prev_in_chunk", F.lag(value_col).over(inner)))
    order_struct = F.struct(*order_cols)
    last = (rows.groupBy(*g, day)
            .agg(F.max_by(F.col(value_col), order_struct).alias("_last"))
            .withColumn("_prev_chunk_last", F.lag("_last").over(chunks))
            .drop("_last"))
    joined = join_null_safe(rows, last, [*g, day], "left")
    value = F.when(F.col("_pos") == 1, F.col("_prev_chunk_last")).otherwise(F.col("_prev_in_chunk"))
    return joined.withColumn(out_col, value).drop("_pos", "_prev_in_chunk", "_prev_chunk_last")


def runs(df: DataFrame, group_cols: Sequence[str], day: str, order_cols: Sequence[str],
         value_col: str, run_col: str = "run_no") -> DataFrame:
    """Add ``run_col``: number of the maximal run of equal ``value_col`` per group.

    Rows are ordered by ``order_cols`` (first column on calendar day ``day``);
    a run ends where the value changes. Runs are numbered from 1 per group.
    """
    g, inner, chunks = _chunked(df, group_cols, day, order_cols)
    order_struct = F.struct(*order_cols)
    rows = (df.withColumn("_pos", F.row_number().over(inner))
            .withColumn("_chg", F.when(F.lag(value_col).over(inner) != F.col(value_col), 1).otherwise(0)))
    summary = (rows.groupBy(*g, day)
               .agg(F.min_by(F.col(value_col), order_struct).alias("_first"),
                    F.max_by(F.col(value_col), order_struct).alias("_last"),
                    F.sum("_chg").alias("_inner")))
    prev_last = F.lag("_last").over(chunks)
    summary = summary.withColumn(
        "_head", F.when(prev_last.isNull() | (prev_last != F.col("_first")), 1).otherwise(0))
    summary = summary.withColumn(
        "_before", F.coalesce(F.sum(F.col("_head") + F.col("_inner")).over(
            chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = rows.join(summary.select(*g, day, "_head", "_before"), [*g, day])
    flag = F.when(F.col("_pos") == 1, F.col("_head")).otherwise(F.col("_chg"))
    joined = joined.withColumn("_flag", flag)
    within = F.sum("_flag").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    return (joined.withColumn(run_col, (F.col("_before") + within).cast("long"))
            .drop("_pos", "_chg", "_head", "_before", "_flag"))


# Days in a cell of ``intervals_in_force``.
CELL_DAYS = 32


def intervals_in_force(days: DataFrame, intervals: DataFrame, key: str, day: str, labels: Sequence[str],
                       start: str = "s", end: str = "e") -> DataFrame:
    """Which labelled intervals of a ``key`` cover each of its ``days``.

    ``intervals`` has the key, the label columns and its first and last day, a
    NULL end meaning none. Returns key, day, the labels, n_in_force and
    first_start, the earliest start among those in force; one row per distinct
    (key, day) and label combination with any.

    No day is paired with intervals. Time is cut into cells: an interval counts
    once for each cell that it fills, and once for each day that it covers in
    the cells where it starts and ends. These counts are added up per cell and
    per day before they are joined, so a person with very many records costs
    no more than the days they lived.
    """
    points = days.select(key, day).where(F.col(day).isNotNull()).distinct().withColumn("_cell", _cell(F.col(day)))
    last = F.broadcast(points.agg(F.max(day).alias("_last")))
    spans = (intervals.crossJoin(last).withColumn("_end", F.least(F.coalesce(end, "_last"), "_last"))
             .where(F.col(start) <= F.col("_end")))
    spans = spans.groupBy(key, *labels, start, "_end").agg(F.count("*").alias("_n"))
    opening, closing = _cell(F.col(start)), _cell(F.col("_end"))

    def added(places: Column, name: str) -> DataFrame:
        return (spans.select(key, *labels, start, "_n", F.explode(places).alias(name)).groupBy(key, *labels, name)
                .agg(F.sum("_n").alias("_n"), F.min(start).alias("_start")))

    def sequence(first: Column, until: Column) -> Column:
        return F.when(first <= until, F.sequence(first, until)).otherwise(F.array().cast("array<int>"))

    origin, one = F.lit("1970-01-01").cast("date"), F.lit(1)
    first, final = F.datediff(start, origin), F.datediff("_end", origin)
    edge = F.concat(sequence(first, F.least(final, (opening + 1) * CELL_DAYS - 1)),
                    F.when(closing > opening, sequence(closing * CELL_DAYS, final)).otherwise(F.array().cast("array<int>")))
    whole = points.join(added(sequence(opening + one, closing - one), "_cell"), [key, "_cell"])
    single = points.withColumn("_day", F.datediff(day, origin)).join(added(edge, "_day"), [key, "_day"])
    columns = [key, day, *labels, "_n", "_start"]
    return (whole.select(*columns).unionByName(single.select(*columns)).groupBy(key, day, *labels)
            .agg(F.sum("_n").alias("n_in_force"), F.min("_start").alias("first_start")))


def _cell(day: Column) -> Column:
    return F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / CELL_DAYS).cast("int")
