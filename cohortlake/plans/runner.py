"""End-to-end study run with stage markers, so a stopped run resumes.

Stages run in order and write all their outputs below one run folder:

1. ``extract``: sample the disease population and subset every table;
2. ``vocabulary``: conform the vocabulary tables of the subset folder;
3. ``staging``: load the subset extracts into their declared schemas;
4. ``cdm``: map and write the nine model tables;
5. ``study``: run the disease study and write its result files.

A stage records completion by writing ``_stages/<stage>`` after its
outputs. A rerun over the same run folder skips completed stages and
starts at the first unfinished one, so the final outputs equal those of
one uninterrupted run with the same seed (the sample is a seeded ranking).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlake.operators.cdm import CdmSource
from cohortlake.operators.cohorts import DEFAULT_DISEASE_CODE, Study
from cohortlake.plans import etl, extraction, study
from cohortlake.schemas import EXTRACTS, REFERENCE_TABLES, VOCABULARY_TABLES
from cohortlake.sources import sinks
from cohortlake.sources.tables import TableFolder, table_path

log = logging.getLogger(__name__)

STAGES = ("extract", "vocabulary", "staging", "cdm", "study")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stage_done(spark: SparkSession, run_dir: str, stage: str) -> bool:
    fs, p = _fs(spark, f"{run_dir}/_stages/{stage}/_SUCCESS")
    return bool(fs.exists(p))


def mark_done(spark: SparkSession, run_dir: str, stage: str) -> None:
    spark.createDataFrame([(stage,)], "stage string").write.mode("overwrite") \
        .json(f"{run_dir}/_stages/{stage}")


class StudyRun:
    """One resumable run of the whole study from raw extracts."""

    def __init__(self, spark: SparkSession, source_folder: str, run_dir: str,
                 code: str = DEFAULT_DISEASE_CODE, n: int = 10, seed: int = 20240101,
                 before_stage: Callable[[str], None] | None = None):
        self.spark = spark
        self.source = source_folder
        self.run_dir = run_dir.rstrip("/")
        self.code, self.n, self.seed = code, n, seed
        self.before_stage = before_stage

    def path(self, *parts: str) -> str:
        return "/".join([self.run_dir, *parts])

    def run(self) -> DataFrame:
        """Run the unfinished stages; return the study's result counts."""
        for stage in STAGES:
            if stage_done(self.spark, self.run_dir, stage):
                log.info("stage %s already complete; skipped", stage)
                continue
            if self.before_stage:
                self.before_stage(stage)
            getattr(self, f"_{stage}")()
            mark_done(self.spark, self.run_dir, stage)
        return self.spark.read.parquet(self.path("study", "summary"))

    def _extract(self) -> None:
        src = TableFolder(self.spark, self.source)
        names = [n for n in (*EXTRACTS, *REFERENCE_TABLES, *VOCABULARY_TABLES) if src.has(n)]
        tables = {n: src[n] for n in names}
        extraction.extract_population(tables, self.code, self.n, self.seed, self.path("extract"))

    def _vocabulary(self) -> None:
        sub = TableFolder(self.spark, self.path("extract"))
        raw = {n: sub[n] for n in VOCABULARY_TABLES if sub.has(n)}
        etl.load_vocabulary(self.spark, raw, self.path("vocabulary"))

    def _staging(self) -> None:
        tables = etl.load_staging(self.spark, self.path("extract"))
        for name, df in tables.items():
            sinks.write_table(df, table_path(self.path("staging"), name))

    def _tables(self) -> dict[str, DataFrame]:
        staged = TableFolder(self.spark, self.path("staging"))
        vocab = self.path("vocabulary")
        tables = {n: staged[n] for n in EXTRACTS if staged.has(n)}
        for n in VOCABULARY_TABLES:
            tables[n] = self.spark.read.parquet(f"{vocab}/{n}")
        return tables

    def _cdm(self) -> None:
        counts = etl.build_cdm(CdmSource(self._tables()), self.path("cdm"))
        sinks.write_table(counts, self.path("cdm", "_counts"))

    def _study(self) -> None:
        summary = study.run_study(Study(CdmSource(self._tables()), self.code), self.path("study"))
        sinks.write_table(summary, self.path("study", "summary"))
