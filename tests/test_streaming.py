"""Streams drained in several batches, with a restart, equal the batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlake.operators import cdm, cohorts, eras
from cohortlake.operators.cdm import CdmSource
from cohortlake.operators.cohorts import Study
from cohortlake.sources.tables import TableFolder
from cohortlake.streaming import jobs as sj
from cohortlake.streaming import tables as vt
from tests.compare import normalise


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def split_into_files(df, order_col, parts, path, late_last=True):
    """Write ``df`` as ``parts`` files in arrival order; the last file holds the earliest rows."""
    w = Window.orderBy(F.col(order_col).desc() if late_last else F.col(order_col))
    ranked = df.withColumn("_r", F.ntile(parts).over(w))
    for i, part in enumerate(sorted(range(1, parts + 1), reverse=True)):
        ranked.where(F.col("_r") == part).drop("_r").coalesce(1).write.parquet(f"{path}/batch{i}")
    return [f"{path}/batch{i}" for i in range(parts)]


def stream_dir(spark, tmp, parts_written):
    """A folder that receives the part files one by one."""
    land = f"{tmp}/landing"
    os.makedirs(land, exist_ok=True)
    for p in parts_written:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(f"{p}/{f}", f"{land}/{os.path.basename(p)}-{f}")
    return land


def test_measurement_ingest_restart_matches_batch_mapping(spark, folder):
    tmp = tempfile.mkdtemp(prefix="stream-meas-")
    t = TableFolder(spark, folder)
    parts = split_into_files(t["observations"], "DATE", 3, f"{tmp}/parts")
    src = CdmSource(t)
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    land = stream_dir(spark, tmp, parts[:2])
    sj.ingest_measurements(sj.file_stream(spark, land), src, out, ckpt)
    stream_dir(spark, tmp, parts[2:])  # late rows arrive after a restart
    sj.ingest_measurements(sj.file_stream(spark, land), src, out, ckpt)
    got = sj.read_measurements(spark, out)
    ids = [r[0] for r in got.select("measurement_id").collect()]
    assert len(ids) == len(set(ids))
    cols = [c for c in got.columns if c != "measurement_id"]
    expected = cdm.measurement_rows(CdmSource(t))
    assert normalise(got.select(cols).collect()) == normalise(expected.select(cols).collect())


def test_cohort_index_dates_are_lowered_by_late_rows(spark, folder):
    tmp = tempfile.mkdtemp(prefix="stream-cohort-")
    t = TableFolder(spark, folder)
    parts = split_into_files(t["conditions"], "START", 3, f"{tmp}/parts")
    study = Study(CdmSource(t))
    land = stream_dir(spark, tmp, parts[:1])
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    sj.maintain_cohort(sj.file_stream(spark, land), study.src, study.disease_codes, out, ckpt)
    stream_dir(spark, tmp, parts[1:])
    sj.maintain_cohort(sj.file_stream(spark, land), study.src, study.disease_codes, out, ckpt)
    got = vt.read_latest(spark, out, sj.COHORT_SCHEMA)
    assert normalise(got.collect()) == normalise(cohorts.disease_cohort(study).collect())


def test_daily_marker_counts_neither_lose_nor_repeat(spark, folder):
    tmp = tempfile.mkdtemp(prefix="stream-days-")
    t = TableFolder(spark, folder)
    parts = split_into_files(t["observations"], "DATE", 3, f"{tmp}/parts")
    land = stream_dir(spark, tmp, parts[:2])
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    sj.count_marker_days(sj.file_stream(spark, land), out, ckpt)
    sj.count_marker_days(sj.file_stream(spark, land), out, ckpt)  # restart with nothing new
    stream_dir(spark, tmp, parts[2:])
    sj.count_marker_days(sj.file_stream(spark, land), out, ckpt)
    got = vt.read_latest(spark, out, sj.COUNT_SCHEMA)
    obs = t["observations"].where(F.col("CODE").isin("1988-5", "4537-7"))
    num = F.regexp_replace("VALUE", r"^\s+|\s+$", "").rlike(r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$")
    expected = obs.groupBy(F.col("CODE").alias("code"), F.to_date("DATE").alias("day")).agg(
        F.count("*").alias("n_rows"), F.sum(F.when(num, 1).otherwise(0)).alias("n_numeric"))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_dedupe_drops_redelivered_encounters(spark, folder):
    tmp = tempfile.mkdtemp(prefix="stream-enc-")
    t = TableFolder(spark, folder)
    enc = t["encounters"]
    enc.coalesce(1).write.parquet(f"{tmp}/parts/batch0")
    enc.coalesce(1).write.parquet(f"{tmp}/parts/batch1")  # the same batch delivered again
    land = stream_dir(spark, tmp, [f"{tmp}/parts/batch0"])
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    sj.dedupe_encounters(sj.file_stream(spark, land), out, ckpt)
    stream_dir(spark, tmp, [f"{tmp}/parts/batch1"])
    sj.dedupe_encounters(sj.file_stream(spark, land), out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == enc.select("Id").distinct().count()
    assert got.select("Id").distinct().count() == got.count()


@pytest.mark.parametrize("domain", ["condition", "drug"])
def test_eras_do_not_depend_on_the_order_of_arrival(spark, folder, domain):
    tmp = tempfile.mkdtemp(prefix="stream-eras-")
    t = TableFolder(spark, folder)
    extract, _ = sj.ERA_SOURCES[domain]
    # Any order: each file holds records of all years, so later files join eras of earlier ones.
    shuffled = t[extract].withColumn("_order", F.xxhash64(F.monotonically_increasing_id()))
    parts = split_into_files(shuffled, "_order", 3, f"{tmp}/parts")
    land = stream_dir(spark, tmp, parts[:2])
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"

    def drain():
        records = sj.file_stream(spark, land).drop("_order")
        sj.maintain_eras(records, CdmSource(t), domain, out, ckpt, buckets=4)

    drain()
    # As after a stop between storing a batch and noting it as done: the batch is replayed.
    os.remove(f"{ckpt}/commits/1")
    os.remove(f"{ckpt}/commits/.1.crc")
    stream_dir(spark, tmp, parts[2:])
    drain()
    got = sj.read_eras(spark, out, domain, buckets=4).drop("domain")
    expected = {"condition": eras.condition_era, "drug": eras.drug_era}[domain](CdmSource(t))
    assert normalise(got.collect()) == normalise(expected.collect())
