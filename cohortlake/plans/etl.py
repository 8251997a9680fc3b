"""The load: extracts and vocabulary in, nine model tables out.

``build_cdm`` builds the patient and encounter key maps once, maps every
table from them and writes each table with overwrite semantics, so a rerun
replaces its earlier output instead of appending to it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.staging import stage
from cohortlake.operators import cdm, eras, quality
from cohortlake.operators.cdm import CdmSource
from cohortlake.operators.population import PATIENT_KEYS
from cohortlake.schemas import CATALOGUES, EXTRACTS, VOCABULARY_TABLES
from cohortlake.session import new_work_dir
from cohortlake.sources import extracts as ext
from cohortlake.sources import sinks
from cohortlake.sources import vocabulary as vocab_src
from cohortlake.sources.tables import TableFolder

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2026-12-31"
# Model tables written at the same time by one load.
PARALLEL_WRITES = 4


def load_staging(spark: SparkSession, folder: str, fmt: str = "parquet",
                 names: Sequence[str] = EXTRACTS, register: bool = True) -> dict[str, DataFrame]:
    """Load the extracts of ``folder`` into their declared schemas.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv``
    with a header; damaged records are set aside, see ``load_records``). A missing or empty patients extract is fatal; another
    missing extract is skipped. Loaded tables are registered as temporary
    views under their names for SQL access by later stages.
    """
    tables = {}
    for name in names:
        path = f"{folder.rstrip('/')}/{name}.{fmt}"
        if not _exists(spark, path):
            if name == "patients":
                raise ext.LoadError(f"required extract {path} is missing")
            log.warning("extract %s is missing; skipped", path)
            continue
        if fmt == "parquet":
            tables[name] = ext.conform_extract(spark.read.parquet(path), name)
        else:
            tables[name] = load_records(spark, path, name, new_work_dir(spark, f"{name}-records"))
    if "patients" in tables and tables["patients"].isEmpty():
        raise ext.LoadError("the patients extract is empty")
    if register:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


def load_records(spark: SparkSession, path: str, name: str, out_dir: str) -> DataFrame:
    """Load a comma-separated extract; set damaged records aside.

    Writes the loaded rows, the rejected records with their reasons
    (``rejected``) and the numbers of records read, loaded and rejected
    (``report``) below ``out_dir``.
    """
    checked = sinks.write_and_read(ext.check_records(spark, path, name), f"{out_dir}/checked")
    good = F.col("reason").isNull()
    sinks.write_table(checked.where(~good).select("record", "reason"), f"{out_dir}/rejected")
    report = sinks.write_and_read(checked.agg(
        F.count("*").alias("records_read"), F.count_if(good).alias("records_loaded"),
        F.count_if(~good).alias("records_rejected")), f"{out_dir}/report").first()
    log.log(logging.WARNING if report.records_rejected else logging.INFO, "%s: %s records read, %s loaded, %s rejected",
            path, *report)
    return checked.where(good).select("row.*")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def patient_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct patients per table; tables without a patient key give NULL patients."""
    frames = []
    for name, df in tables.items():
        key = PATIENT_KEYS.get(name)
        patients = F.count_distinct(key) if key else F.lit(None).cast("long")
        frames.append(df.agg(F.count(F.lit(1)).alias("rows_loaded"), patients.alias("n_patients"))
                      .select(F.lit(name).alias("table_name"), "rows_loaded", "n_patients"))
    return quality.union_all(frames)


def load_supplements(tables, out_dir: str) -> DataFrame:
    """Write the concept table with its separate delivery, and the catalogues.

    ``tables`` has the delivered tables by name and has(name). Additions
    without a name are skipped, those with impossible dates set aside. The
    result always starts from the delivered concept table, so a rerun never
    adds them twice. Returns rows read, loaded, skipped and rejected per table.
    """
    frames = []
    n = F.count(F.lit(1))
    if tables.has("concept_additions"):
        extra = tables["concept_additions"]
        named = F.coalesce(F.col("concept_name") != "", F.lit(False))
        dated = vocab_src.date_checks("concept")
        sinks.write_table(extra.where(named & ~dated), f"{out_dir}/rejected/concept_additions")
        sinks.write_table(vocab_src.append_concepts(tables["concept"], extra.where(dated)), f"{out_dir}/concept")
        frames.append(extra.agg(n.alias("rows_read"), F.count_if(named & dated).alias("rows_loaded"),
                                F.count_if(~named).alias("rows_skipped"), F.count_if(named & ~dated).alias("rows_rejected"))
                      .select(F.lit("concept_additions").alias("table_name"), "*"))
    for name in CATALOGUES:
        if tables.has(name):
            written = sinks.write_and_read(tables[name], f"{out_dir}/{name}")
            zero = F.lit(0).cast("long")
            frames.append(written.agg(n.alias("rows_read"), n.alias("rows_loaded")).select(
                F.lit(name).alias("table_name"), "*", zero.alias("rows_skipped"), zero.alias("rows_rejected")))
    return quality.union_all(frames)


def staging_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return quality.row_counts(tables, count_col="rows_loaded")


def load_vocabulary(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str | None = None):
    """Conform the vocabulary tables; write them when ``out_dir`` is given.

    Returns (conformed tables, report) where the report has rows_read,
    rows_loaded and rows_rejected per table.
    """
    conformed, frames = {}, []
    for name in VOCABULARY_TABLES:
        if name not in raw:
            continue
        loaded, rejected = vocab_src.conform_vocabulary(raw[name], name)
        if out_dir:
            loaded = sinks.write_and_read(loaded, f"{out_dir}/{name}")
            rejected = sinks.write_and_read(rejected, f"{out_dir}/rejected/{name}")
        conformed[name] = loaded
        ok = vocab_src.date_checks(name)
        frames.append(
            raw[name].agg(F.count(F.lit(1)).cast("long").alias("rows_read"),
                          F.count(F.when(ok, 1)).cast("long").alias("rows_loaded"))
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded",
                    (F.col("rows_read") - F.col("rows_loaded")).alias("rows_rejected")))
    return conformed, quality.union_all(frames)


def cdm_builders(src: CdmSource, as_of: str = DEFAULT_AS_OF) -> dict:
    """Builders of the nine model tables, all sharing the source's key maps."""
    return {
        "person": lambda: cdm.person(src),
        "observation_period": lambda: cdm.observation_period(src, as_of),
        "visit_occurrence": lambda: cdm.visit_occurrence(src),
        "condition_occurrence": lambda: cdm.condition_occurrence(src),
        "drug_exposure": lambda: cdm.drug_exposure(src),
        "measurement": lambda: cdm.measurement(src),
        "procedure_occurrence": lambda: cdm.procedure_occurrence(src),
        "observation": lambda: cdm.observation(src),
        "death": lambda: cdm.death(src),
    }


def cdm_tables(src: CdmSource, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The nine model tables."""
    return {name: build() for name, build in cdm_builders(src, as_of).items()}


def cdm_row_sets(src: CdmSource, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The nine model tables without row ids, for counting without materialising.

    The encounter join never changes a row count (encounter keys are unique),
    so the fact row sets skip it.
    """
    return {
        "person": cdm.person(src),
        "observation_period": cdm.observation_period(src, as_of),
        "visit_occurrence": cdm.visit_occurrence(src),
        "condition_occurrence": cdm.condition_rows(src, with_visits=False),
        "drug_exposure": cdm.drug_rows(src, with_visits=False),
        "measurement": cdm.measurement_rows(src, with_visits=False),
        "procedure_occurrence": cdm.procedure_rows(src, with_visits=False),
        "observation": cdm.observation_rows(src, with_visits=False),
        "death": cdm.death(src),
    }


def check_load(src: CdmSource) -> DataFrame:
    """Gate status: empty patients is fatal, empty person a warning."""
    spark = src["patients"].sparkSession
    n_patients = 0 if src["patients"].isEmpty() else 1
    n_person = 0 if n_patients == 0 or src.person_rows.isEmpty() else 1
    return quality.check_load(n_patients, n_person, spark)


def enforce(status: DataFrame) -> None:
    """Stop on a failed fatal check; log failed warnings."""
    for row in status.collect():
        if not row["passed"]:
            if row["level"] == "fatal":
                raise ext.LoadError(f"load check {row['check']} failed")
            log.warning("load check %s failed", row["check"])


def build_cdm(src: CdmSource, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the nine model tables below ``out_dir``; return their row counts.

    Empty patients stops the load before anything is written; an empty
    person table is logged as a warning. A rerun into the same folder
    replaces each table. Later deliveries cannot be appended, since ids would
    repeat: ``cohortlake.plans.incremental`` takes them.
    """
    enforce(check_load(src))
    src.prepare()
    spark = src["patients"].sparkSession

    def build_and_write(item):
        name, build = item
        written = sinks.write_and_read(build(), f"{out_dir}/{name}")
        return name, written.count()

    # the tables are independent jobs; running a few at once keeps executors busy
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        counts = list(pool.map(build_and_write, cdm_builders(src, as_of).items()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Model tables without a person.
PERSONLESS = ("location", "care_site", "provider", "cost")


def device_source(src: CdmSource) -> CdmSource:
    """``src`` with the separately delivered concepts, which hold the device codes, and the same key maps."""
    tables = {name: src[name] for name in ("patients", "encounters", "devices")}
    concept = vocab_src.append_concepts(src["concept"], src["concept_additions"])
    out = CdmSource(tables | {"concept": concept})
    out.person_rows, out.visit_rows = src.person_rows, src.visit_rows
    return out


def build_full_model(src: CdmSource, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write all nineteen model tables; return rows and persons of each.

    Every table uses the same patient and encounter keys. A rerun into the
    same folder replaces the tables. Empty patients stops the load.
    """
    enforce(check_load(src))
    src.prepare()
    src.known_visits = src.known_visits.drop("Id", "PATIENT").checkpoint()
    builders = cdm_builders(src, as_of) | {
        "visit_detail": lambda: eras.visit_detail(src),
        "device_exposure": lambda: cdm.device_exposure(device_source(src)),
        "location": lambda: cdm.location(src["patients"]),
        "care_site": lambda: cdm.care_site(src["organizations"]),
        "provider": lambda: cdm.provider(src["providers"], src["organizations"]),
        "payer_plan_period": lambda: eras.payer_plan_period(src),
        "cost": lambda: cdm.cost(src),
        "drug_era": lambda: eras.drug_era(src),
        "dose_era": lambda: eras.dose_era(src),
        "condition_era": lambda: eras.condition_era(src),
    }

    def build_and_write(item):
        name, build = item
        written = sinks.write_and_read(build(), f"{out_dir}/{name}")
        persons = None if name in PERSONLESS else written.select("person_id").distinct().count()
        return name, written.count(), persons

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        counts = list(pool.map(build_and_write, builders.items()))
    return src["patients"].sparkSession.createDataFrame(
        counts, "table_name string, row_count bigint, n_persons bigint")


def table_counts(src: CdmSource, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Row counts after the extract load ('staging') and after mapping ('cdm')."""
    staging = {n: src[n] for n in EXTRACTS if _has(src, n)}
    frames = [quality.row_counts(staging, stage="staging"),
              quality.row_counts(cdm_row_sets(src, as_of), stage="cdm")]
    return quality.union_all(frames)


def _has(src: CdmSource, name: str) -> bool:
    tables = src.tables
    return tables.has(name) if isinstance(tables, TableFolder) else name in tables


def quarantine_tables(tables: Mapping[str, DataFrame], out_dir: str | None = None):
    """Set aside defective rows; write clean and quarantined tables when asked.

    Returns (clean tables, counts by table and reason). When writing, each
    extract's defects and defective rows are written once to the work folder,
    so its reason counts and both outputs read them without recomputing the
    joins; extracts are processed concurrently.
    """
    if not out_dir:
        clean, _, counts = quality.quarantine(tables)
        return clean, counts
    spark = tables["patients"].sparkSession
    names = [n for n in EXTRACTS if n in tables]

    def run(name: str):
        clean, quarantined, counts = quality.quarantine_table(
            name, tables[name], tables["patients"], tables.get("encounters"),
            materialise=lambda df: stage(df, f"{name}-defects"))
        sinks.write_table(quarantined, f"{out_dir}/quarantine/{name}")
        written = sinks.write_and_read(clean, f"{out_dir}/clean/{name}")
        return name, written, counts.collect()

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        results = list(pool.map(run, names))
    rows = [tuple(r) for _, _, c in results for r in c]
    counts = spark.createDataFrame(rows, "table_name string, reason string, n_rows bigint")
    return {n: w for n, w, _ in results}, counts
