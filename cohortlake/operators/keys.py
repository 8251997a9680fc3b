"""Dense surrogate keys computed without a single-partition window.

A global ``row_number()`` over an unpartitioned window runs in one task. The
operators here number rows in three distributed steps instead:

1. range-partition (and sort within partitions) by the ordering key, so that
   every partition holds a contiguous slice of the order;
2. checkpoint the result to the shared checkpoint folder, so that the row
   counts and the numbering read the same, fixed partitions (range bounds
   are sampled and a recomputation could move rows between partitions);
3. count rows per partition (one number per partition reaches the driver),
   turn the counts into offsets, and add each row's position in its
   partition, which ``monotonically_increasing_id`` carries in its low bits.

Step 3 is a narrow projection over reliable data, so the keys are stable
when executors are lost and the key map can be reused by every mapper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.session import checkpoint_root

_POSITION_MASK = (1 << 33) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _offset_column(offsets: list[int]) -> Column:
    if not offsets:
        return F.lit(0).cast("long")
    return F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                        F.spark_partition_id() + 1)


def number_materialised(fixed: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col`` = 1..N over a checkpointed DataFrame, in partition order.

    ``fixed`` must be reliably materialised (``checkpoint``), so that its
    partitions hold the same rows on every read.
    """
    n_parts = fixed.rdd.getNumPartitions()
    counts = dict(fixed.groupBy(F.spark_partition_id().alias("p")).count().collect())
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))
    return fixed.withColumn(id_col, (_offset_column(offsets) + position + 1).cast("long"))


def dense_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Distinct ids 1..N for the rows of ``df``; which row gets which is open.

    The rows are checkpointed once, so the ids stay fixed when the result is
    read several times (a count, a write and a join see the same ids).
    """
    checkpoint_root(df.sparkSession)
    return number_materialised(df.checkpoint(eager=True), id_col)


def rank_keys(df: DataFrame, key: str | list[str], id_col: str,
              num_partitions: int | None = None, drop_null: bool = True) -> DataFrame:
    """Rows of ``df`` with ``id_col`` = 1-based rank by ``key`` in code-point order.

    ``key`` is one column or a list (compared in turn, NULLs first). ``df``
    must hold each key once (deduplicate first); with ``drop_null`` rows with
    a NULL key are dropped. Text compares by its UTF-8 bytes, which is
    code-point order.
    """
    cols = [key] if isinstance(key, str) else list(key)
    checkpoint_root(df.sparkSession)
    if drop_null:
        for c in cols:
            df = df.where(F.col(c).isNotNull())
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *[F.col(c).asc() for c in cols])
              .sortWithinPartitions(*cols))
    return number_materialised(ranged.checkpoint(eager=True), id_col)


def distinct_rank_keys(df: DataFrame, key: str, id_col: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Key map (``key``, ``id_col``) over the distinct non-NULL values of ``key``."""
    return rank_keys(df.select(key).distinct(), key, id_col, num_partitions)


def person_rows(patients: DataFrame) -> DataFrame:
    """One patients row per distinct Id with ``person_id`` = rank of Id.

    Rows equal in Id are copies of one patient, so any one of them stands
    for it. The result is the shared person key map: mappers select
    (Id, person_id) from it, and the person and death tables read its other
    columns without another join.
    """
    return rank_keys(patients.dropDuplicates(["Id"]), "Id", "person_id")


def visit_rows(encounters: DataFrame) -> DataFrame:
    """One encounters row per distinct Id with ``visit_occurrence_id`` = rank of Id."""
    return rank_keys(encounters.dropDuplicates(["Id"]), "Id", "visit_occurrence_id")


def person_key_map(patients: DataFrame) -> DataFrame:
    """(Id, person_id) for every distinct patient Id."""
    return person_rows(patients).select("Id", "person_id")


def visit_key_map(encounters: DataFrame) -> DataFrame:
    """(Id, visit_occurrence_id) for every distinct encounter Id."""
    return visit_rows(encounters).select("Id", "visit_occurrence_id")


def new_keys(existing: DataFrame, batch: DataFrame, key: str, id_col: str, top: int) -> DataFrame:
    """Keys of ``batch`` that ``existing`` lacks, with ids from ``top`` + 1 in ascending key order."""
    fresh = batch.select(key).distinct().join(existing.select(key), key, "left_anti")
    numbered = rank_keys(fresh, key, "_rank")
    return numbered.select(key, (F.col("_rank") + F.lit(top)).cast("long").alias(id_col))


def upsert_keys(existing: DataFrame, batch: DataFrame, key: str, id_col: str) -> DataFrame:
    """Merge new keys of ``batch`` into the key map ``existing``.

    Keys already present keep their ids; new keys get ids after the current
    maximum, in ascending key order. Re-applying a batch changes nothing.
    """
    top = existing.agg(F.max(id_col)).first()[0] or 0
    return existing.select(key, id_col).unionByName(new_keys(existing, batch, key, id_col, top))
