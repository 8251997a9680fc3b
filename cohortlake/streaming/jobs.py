"""Streaming versions of the incremental jobs.

Extract files are read as a stream in arrival (file modification) order,
``files_per_trigger`` files per micro-batch. Static inputs (patients,
encounters, vocabulary) are joined to each micro-batch; their key maps are
built once and written to tables before the stream starts. No watermark is set anywhere:
late rows are never dropped, they update the rows they belong to.

Every sink is restartable from its checkpoint folder without losing or
repeating rows: appends go through a file sink or per-batch folders that a
replayed batch overwrites, and upserts write versioned tables (see
``cohortlake.streaming.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.functions.dates import day_of
from cohortlake.functions.joins import bounded_broadcast
from cohortlake.functions.values import is_decimal_number
from cohortlake.operators import eras, keys
from cohortlake.operators.cdm import CdmSource, map_measurements, measurement_observations
from cohortlake.operators.intervals import merge_intervals
from cohortlake.sources import sinks
from cohortlake.sources.buckets import BucketStore
from cohortlake.streaming import tables as vt

# Inflammatory marker codes (LOINC) whose daily counts are kept.
MARKER_CODES = ("1988-5", "4537-7")


def file_stream(spark: SparkSession, path: str, files_per_trigger: int = 1,
                bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a table as a stream, oldest files first.

    A micro-batch takes ``files_per_trigger`` files or, if given, as many as
    make up ``bytes_per_trigger``, which suits many small files.

    ``path`` is a table folder (new files land in it) or a single file,
    which is streamed from its parent folder through a name filter.
    """
    schema = spark.read.parquet(path).schema
    size = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(schema).option(*size).option("latestFirst", False)
    fs, p = vt._fs(spark, path)
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def freeze_key_maps(src: CdmSource, folder: str) -> CdmSource:
    """A copy of ``src`` whose key maps are read from tables written below ``folder``.

    Streams join static data per micro-batch; reading the key maps from
    written tables keeps the static side a plain scan.
    """
    frozen = CdmSource(src.tables)
    spark = src["patients"].sparkSession
    src.person_rows.write.mode("overwrite").parquet(f"{folder}/person_rows")
    src.visit_rows.write.mode("overwrite").parquet(f"{folder}/visit_rows")
    frozen.person_rows = spark.read.parquet(f"{folder}/person_rows")
    frozen.visit_rows = spark.read.parquet(f"{folder}/visit_rows")
    return frozen


def freeze_person_keys(src: CdmSource, folder: str) -> CdmSource:
    """A copy of ``src`` that reads the patient key map from a table written below ``folder``."""
    frozen = CdmSource(src.tables)
    frozen.person_rows = sinks.write_and_read(src.person_rows.select("Id", "person_id"), f"{folder}/person_rows")
    return frozen


def _run(writer, checkpoint_dir: str, available_now: bool = True, stop_after: int | None = None):
    """Start a stream, drain what is available, and wait for it to end.

    ``stop_after`` stops the query after that many micro-batches (used to
    exercise restarts); the next start resumes from the checkpoint.
    """
    w = writer.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if stop_after is None:
        q.awaitTermination()
    else:
        while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] + 1 < stop_after):
            q.awaitTermination(0.2)
        q.stop()
    return q


# -- measurement ingest ------------------------------------------------------------

MEASUREMENT_ID_BATCH_SHIFT = 40


def ingest_measurements(observations: DataFrame, src: CdmSource, out_dir: str, checkpoint_dir: str,
                        stop_after: int | None = None) -> None:
    """Map streamed observation records to measurement rows appended below ``out_dir``.

    Each micro-batch is mapped exactly as the batch mapper does (TYPE rule,
    known patients, concept and unit lookups, value parsing) and written to
    its own ``batch=<id>`` folder, replaced if the batch is replayed.
    ``measurement_id`` = batch id * 2^40 + a dense id within the batch.
    """
    src = freeze_key_maps(src, f"{checkpoint_dir}/key_maps")
    mapped = map_measurements(src, measurement_observations(observations))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = keys.dense_row_ids(batch, "_n")
        rows = numbered.select(
            (F.lit(batch_id).cast("long") * F.lit(1 << MEASUREMENT_ID_BATCH_SHIFT) + F.col("_n"))
            .alias("measurement_id"), *batch.columns)
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    _run(mapped.writeStream.foreachBatch(write_batch), checkpoint_dir, stop_after=stop_after)


def read_measurements(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop("batch")


# -- cohort index dates ------------------------------------------------------------

COHORT_SCHEMA = T.StructType([T.StructField("person_id", T.LongType()),
                              T.StructField("index_date", T.DateType())])


def maintain_cohort(conditions: DataFrame, src: CdmSource, disease_codes: DataFrame,
                    table_dir: str, checkpoint_dir: str, stop_after: int | None = None) -> None:
    """Upsert (person_id, index_date) as qualifying condition records stream in.

    A new member appears with its first qualifying row; a late row with an
    earlier START lowers the index date. Each batch is reduced to one row
    per person before it is merged into the table.
    """
    src = freeze_key_maps(src, f"{checkpoint_dir}/key_maps")
    codes = bounded_broadcast(disease_codes.select(F.col("code").alias("_dcode")).distinct())
    hits = conditions.join(codes, conditions["CODE"] == codes["_dcode"], "left_semi")
    hits = src.with_person(hits.select("PATIENT", "START"))
    spark = conditions.sparkSession
    versions = vt.VersionWriter(spark, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = batch.groupBy("person_id").agg(F.min("START").alias("index_date"))
        current = vt.read_before(spark, table_dir, batch_id, COHORT_SCHEMA)
        merged = current.unionByName(updates).groupBy("person_id") \
            .agg(F.min("index_date").alias("index_date"))
        versions.write(merged, batch_id)

    _run(hits.writeStream.foreachBatch(upsert), checkpoint_dir, stop_after=stop_after)


# -- daily marker counts ------------------------------------------------------------

COUNT_SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("day", T.DateType()),
                             T.StructField("n_rows", T.LongType()), T.StructField("n_numeric", T.LongType())])


def count_marker_days(observations: DataFrame, table_dir: str, checkpoint_dir: str,
                      codes=MARKER_CODES, stop_after: int | None = None) -> None:
    """Keep per (code, day) counts of marker records; late rows update their day."""
    rows = observations.where(F.col("CODE").isin(list(codes)))
    spark = observations.sparkSession
    versions = vt.VersionWriter(spark, table_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.col("CODE").alias("code"), day_of("DATE").alias("day")).agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.sum(F.when(is_decimal_number("VALUE"), 1).otherwise(0)).cast("long").alias("n_numeric"))
        current = vt.read_before(spark, table_dir, batch_id, COUNT_SCHEMA)
        merged = current.unionByName(counts).groupBy("code", "day").agg(
            F.sum("n_rows").cast("long").alias("n_rows"), F.sum("n_numeric").cast("long").alias("n_numeric"))
        versions.write(merged, batch_id)

    _run(rows.writeStream.foreachBatch(add), checkpoint_dir, stop_after=stop_after)


# -- encounter de-duplication ------------------------------------------------------------

def dedupe_encounters(encounters: DataFrame, out_dir: str, checkpoint_dir: str,
                      stop_after: int | None = None) -> None:
    """Pass each encounter Id once; seen Ids live in checkpointed state.

    The file sink commits each batch atomically with the stream's offsets,
    so a restart neither loses nor repeats rows.
    """
    passed = encounters.dropDuplicates(["Id"])
    writer = passed.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    _run(writer, checkpoint_dir, stop_after=stop_after)


# -- clinical eras ------------------------------------------------------------

# Columns that identify an era's group, by domain, and the intervals it is merged from.
ERA_SOURCES = {"drug": ("medications", eras.drug_intervals), "condition": ("conditions", eras.condition_intervals)}


def maintain_eras(records: DataFrame, src: CdmSource, domain: str, table_dir: str, checkpoint_dir: str,
                  buckets: int = 16, stop_after: int | None = None) -> None:
    """Keep the drug or condition eras of every person up to date as records stream in.

    The stored eras are the state. New records are merged with the eras of
    their bucket of persons, counts added up, so a late record opens an era,
    lengthens one or joins two into one. Other buckets stay as they are. A
    micro-batch is stored together with its number: when it is replayed after
    a stop, it is not counted again.
    """
    extract, intervals = ERA_SOURCES[domain]
    static = freeze_person_keys(src, f"{checkpoint_dir}/key_maps")
    store = BucketStore(records.sparkSession, table_dir, buckets)
    group = ["person_id", "concept_id"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.state.last.get("batch", -1):
            return
        now = CdmSource({name: static[name] for name in ("concept", "concept_ancestor")} | {extract: batch})
        now.person_rows, now.vocabulary_sizes = static.person_rows, static.vocabulary_sizes
        new = merge_intervals(intervals(now), group, "s", "e", eras.ERA_GAP_DAYS, "n_records").persist()
        touched = store.buckets_of(new, "person_id")
        stored = store.rows("eras", touched)
        both = new if stored is None else stored.unionByName(new)
        merged = merge_intervals(both, group, "s", "e", eras.ERA_GAP_DAYS, "n", weight="n_records")
        change = store.change()
        store.replace(change, "eras", "person_id", merged.withColumnRenamed("n", "n_records"), touched)
        change.last["batch"] = batch_id
        store.commit(change)
        new.unpersist()

    _run(records.writeStream.foreachBatch(merge), checkpoint_dir, stop_after=stop_after)


def read_eras(spark: SparkSession, table_dir: str, domain: str, buckets: int = 16) -> DataFrame:
    """The eras of one domain as they stand, also while the stream runs."""
    rows = BucketStore(spark, table_dir, buckets).rows("eras")
    if rows is None:
        rows = spark.createDataFrame([], "person_id long, concept_id long, s date, e date, n_records long")
    return rows.select("person_id", F.lit(domain).alias("domain"), "concept_id", F.col("s").alias("era_start_date"),
                       F.col("e").alias("era_end_date"), "n_records")
