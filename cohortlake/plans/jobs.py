"""Jobs over a folder of Parquet tables: one function per report or table.

Each job takes a session and the folder holding the extracts and
vocabulary (``<name>.parquet`` per table) and returns a DataFrame. Jobs
with side outputs (written tables, result files) write below the session's
checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import (analytics, cdm, claims, cohorts, comparisons, disclosure, eras, markers, population,
                                  propensity, quality, stats, suggestions)
from cohortlake.operators import vocabulary as vocab
from cohortlake.operators.cdm import CdmSource
from cohortlake.operators.cohorts import Study
from cohortlake.plans import etl, extraction
from cohortlake.plans import study as study_plan
from cohortlake.plans.runner import StudyRun
from cohortlake.schemas import EXTRACTS, REFERENCE_TABLES, REMAINING_EXTRACTS, VOCABULARY_TABLES
from cohortlake.session import new_work_dir
from cohortlake.sources import sinks
from cohortlake.sources import vocabulary as vocab_src
from cohortlake.sources.tables import TableFolder, table_path
from cohortlake.streaming import jobs as sj
from cohortlake.streaming import tables as vt

log = logging.getLogger(__name__)


def source(spark: SparkSession, folder: str) -> CdmSource:
    """Extracts and vocabulary of ``folder`` with shared key maps."""
    return CdmSource(TableFolder(spark, folder))


def study(spark: SparkSession, folder: str) -> Study:
    """The default disease study over ``folder``."""
    return Study(source(spark, folder))


# -- keys -------------------------------------------------------------------

def person_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return source(spark, folder).person_rows.select("Id", "person_id")


def visit_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return source(spark, folder).visit_rows.select("Id", "visit_occurrence_id")


# -- cohort analytics ---------------------------------------------------------

def disease_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.disease_cohort(study(spark, folder))


def cohort_size(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_size(study(spark, folder))


def _result(spark: SparkSession, name: str, df: DataFrame, out: str | None) -> DataFrame:
    """Write a study result as ``<name>.csv`` below ``out`` and return its rows."""
    out = out or new_work_dir(spark, "results")
    rows = sinks.write_and_read(df, f"{out}/{name}")
    sinks.write_results_csv(rows, f"{out}/{name}.csv")
    return rows


def comorbidity_prevalence(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _result(spark, "comorbidity_prevalence", cohorts.comorbidity_prevalence(study(spark, folder)), out)


def comorbidity_prevalence_at_index(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.comorbidity_prevalence(study(spark, folder), before_index=True)


def comorbidity_prevalence_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.comorbidity_prevalence_by_sex(study(spark, folder))


def comorbidity_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.comorbidity_pair_counts(study(spark, folder))


def disease_progression(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _result(spark, "disease_progression", cohorts.disease_progression(study(spark, folder)), out)


def treatment_exposures(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _result(spark, "treatment_exposures", cohorts.treatment_exposures(study(spark, folder)), out)


def marker_values_on_treatment(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.marker_values_on_treatment(study(spark, folder))


def time_to_first_treatment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    first = cohorts.time_to_first_treatment(cohorts.treatment_exposures(study(spark, folder)))
    return _result(spark, "time_to_first_treatment", first, out)


def analysis_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.analysis_summary(study(spark, folder))


def cohort_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_demographics(study(spark, folder))


def cohort_incidence_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_incidence_by_year(study(spark, folder))


def incidence_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.incidence_rate_by_year(study(spark, folder))


def cohort_visit_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_visit_utilisation(study(spark, folder))


def cohort_cost_first_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_cost_first_year(study(spark, folder))


def marker_trajectory_bins(spark: SparkSession, folder: str, harmonised: str | None = None) -> DataFrame:
    """Trajectories of the recorded values, or of those that a harmonisation wrote to the folder ``harmonised``."""
    values = spark.read.parquet(harmonised) if harmonised else None
    return analytics.marker_trajectory_bins(study(spark, folder), harmonised=values)


def marker_change_after_treatment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.marker_change_after_treatment(study(spark, folder))


def treatment_pathways(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.treatment_pathways(study(spark, folder))


def time_to_biologic_escalation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.time_to_biologic_escalation(study(spark, folder))


def treatment_class_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.treatment_class_by_year(study(spark, folder))


def treatment_persistence(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.treatment_persistence(study(spark, folder))


def cohort_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_follow_up(study(spark, folder))


def proportion_of_days_covered(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.proportion_of_days_covered(study(spark, folder))


def cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.cohort_survival(study(spark, folder))


def baseline_covariates(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.baseline_covariates(study(spark, folder))


def condition_excess_in_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.condition_excess(study(spark, folder))


def publishable_comorbidity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return disclosure.publishable_comorbidity_counts(study(spark, folder))


def suggest_code_mappings(spark: SparkSession, folder: str) -> DataFrame:
    src = source(spark, folder)
    codes = suggestions.unmapped_codes(src, {"conditions": "SNOMED", "procedures": "SNOMED", "medications": "RxNorm"})
    return suggestions.suggest_mappings(codes, src["concept"])


def hospital_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.hospital_readmissions(study(spark, folder))


def matched_control_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.matched_controls(study(spark, folder))


def comparable_treatment_groups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Covariate balance of treated and untreated members; their pairs are written to ``matched_pairs`` below ``out``."""
    return propensity.comparable_groups(study(spark, folder), out or new_work_dir(spark, "treatment-groups"))


def measurement_unit_harmonisation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Marker values in one unit, written to ``harmonised_markers`` below ``out`` for the trajectory job."""
    out = out or new_work_dir(spark, "harmonised")
    return sinks.write_and_read(markers.harmonised_markers(source(spark, folder)), f"{out}/harmonised_markers")


def payer_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return claims.payer_coverage_by_year(t["patients"], t["encounters"], t["payers"])


def claims_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Balances of all claims; charges that belong to none are written to ``unclaimed``."""
    t = TableFolder(spark, folder)
    out = out or new_work_dir(spark, "claims")
    charges = sinks.write_and_read(claims.ledger_charges(t["procedures"], t["medications"]), f"{out}/charges")
    reconciled, unclaimed = claims.reconcile_claims(t["encounters"], charges)
    sinks.write_table(unclaimed, f"{out}/unclaimed")
    return reconciled


# -- vocabulary ----------------------------------------------------------------

# The study's code lists: disease and comorbidities (SNOMED), markers (LOINC).
STUDY_CODES = (("SNOMED", "69896004"), ("SNOMED", "49601007"), ("SNOMED", "64859006"),
               ("SNOMED", "35489007"), ("SNOMED", "73211009"), ("LOINC", "1988-5"),
               ("LOINC", "4537-7"))


def resolve_code_list(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    codes = vocab.code_list(spark, STUDY_CODES)
    return vocab.resolve_codes(t["concept"], codes).select(
        "vocabulary_id", "code", F.col("concept_id").cast("long"))


def resolve_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return vocab.resolve_ingredients(TableFolder(spark, folder)["concept"])


def expand_descendants(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    roots = vocab.resolve_codes(t["concept"], vocab.code_list(
        spark, [c for c in STUDY_CODES if c[0] == "SNOMED"]))
    roots = roots.select(F.col("code").alias("root_code"),
                         F.col("concept_id").cast("long").alias("root_concept_id"))
    out = vocab.expand_descendants(t["concept_ancestor"], roots, "root_concept_id")
    return out.select("root_code", "root_concept_id", F.col("descendant_concept_id").cast("long"))


def follow_maps_to(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    out = vocab.follow_maps_to(t["concept"], t["concept_relationship"], t["encounters"], "CODE")
    return out.select("code", F.col("source_concept_id").alias("visit_source_concept_id"),
                      F.col("target_concept_id").alias("visit_concept_id"))


def source_to_standard_map(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    mapping = vocab.source_to_standard_map(t["concept"], t["concept_relationship"])
    return sinks.write_and_read(mapping, f"{new_work_dir(spark, 'vocabulary-map')}/source_to_standard_map")


def source_to_source_map(spark: SparkSession, folder: str) -> DataFrame:
    return vocab.source_to_source_map(TableFolder(spark, folder)["concept"])


def concept_ancestor_closure(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return vocab.ancestor_closure(t["concept"], t["concept_relationship"])


# -- model tables -----------------------------------------------------------------

def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a model table to a fresh run folder and return the stored table."""
    return sinks.write_and_read(df, f"{new_work_dir(spark, name)}/{name}")


def cdm_person(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "person", cdm.person(source(spark, folder)))


def cdm_observation_period(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "observation_period", cdm.observation_period(source(spark, folder)))


def cdm_death(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "death", cdm.death(source(spark, folder)))


def cdm_visit_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "visit_occurrence", cdm.visit_occurrence(source(spark, folder)))


def cdm_condition_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "condition_occurrence", cdm.condition_occurrence(source(spark, folder)))


def cdm_drug_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "drug_exposure", cdm.drug_exposure(source(spark, folder)))


def cdm_procedure_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "procedure_occurrence", cdm.procedure_occurrence(source(spark, folder)))


def cdm_measurement(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "measurement", cdm.measurement(source(spark, folder)))


def cdm_observation(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "observation", cdm.observation(source(spark, folder)))


def cdm_location(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "location", cdm.location(TableFolder(spark, folder)["patients"]))


def cdm_care_site(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "care_site", cdm.care_site(TableFolder(spark, folder)["organizations"]))


def cdm_provider(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return _written(spark, "provider", cdm.provider(t["providers"], t["organizations"]))


def cdm_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "cost", cdm.cost(source(spark, folder)))


def cdm_device_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "device_exposure", cdm.device_exposure(etl.device_source(source(spark, folder))))


def visit_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return eras.visit_rollup(source(spark, folder))


def cdm_visit_detail(spark: SparkSession, folder: str) -> DataFrame:
    return eras.visit_detail(source(spark, folder))


def cdm_payer_plan_period(spark: SparkSession, folder: str) -> DataFrame:
    return eras.payer_plan_period(source(spark, folder))


def cdm_drug_era(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "drug_era", eras.drug_era(source(spark, folder)))


def cdm_dose_era(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "dose_era", eras.dose_era(source(spark, folder)))


def cdm_condition_era(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "condition_era", eras.condition_era(source(spark, folder)))


# -- population selection -------------------------------------------------------------

def qualifying_patients(spark: SparkSession, folder: str) -> DataFrame:
    return population.qualifying_patients(TableFolder(spark, folder)["conditions"],
                                          cohorts.DEFAULT_DISEASE_CODE)


def filter_patients_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return population.filter_age(TableFolder(spark, folder)["patients"], 45, 120, "2026-12-31")


def keep_ever_diagnosed(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return population.keep_ever_diagnosed(t["patients"], t["conditions"], [cohorts.DEFAULT_DISEASE_CODE])


def keep_active_condition(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return population.keep_active_condition(t["patients"], t["conditions"],
                                            [cohorts.DEFAULT_DISEASE_CODE], "2026-12-31")


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    s = study(spark, folder)
    try:
        codes = s.disease_codes
    except cohorts.StudyError:
        codes = None
    return population.attrition(s.src["patients"], s.src["conditions"], codes,
                                cohorts.DEFAULT_DISEASE_CODE, 45, 120, "2026-12-31")


# -- quality reports ----------------------------------------------------------------------

def _extracts(t: TableFolder) -> dict[str, DataFrame]:
    return {name: t[name] for name in EXTRACTS if t.has(name)}


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report(_extracts(TableFolder(spark, folder)))


def orphan_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_rows_report(_extracts(TableFolder(spark, folder)))


def implausible_dates_report(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return quality.implausible_dates_report({n: t[n] for n in ("patients", *quality.EVENT_DAYS) if t.has(n)})


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "quarantine")
    _, counts = etl.quarantine_tables(_extracts(TableFolder(spark, folder)), out)
    return counts


def lookup_source_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return quality.lookup_source_codes(_extracts(t), t["concept"])


def mapping_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    report = quality.mapping_coverage_report(_extracts(t), t["concept"])
    return quality.coverage_with_empty(report, [n for n, *_ in quality.MAIN_CODE_SOURCES])


def unmapped_source_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return quality.unmapped_source_codes(_extracts(t), t["concept"], k=20)


def vocabulary_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return quality.vocabulary_integrity_check(t["concept"], t["concept_relationship"], t["concept_ancestor"])


def measurement_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.measurement_value_summary(cdm.measurement_rows(source(spark, folder), with_visits=False))


def _main_concepts(src: CdmSource) -> dict:
    return {
        "condition_occurrence": (cdm.condition_rows(src, with_visits=False), "condition_concept_id"),
        "drug_exposure": (cdm.drug_rows(src, with_visits=False), "drug_concept_id"),
        "procedure_occurrence": (cdm.procedure_rows(src, with_visits=False), "procedure_concept_id"),
        "measurement": (cdm.measurement_rows(src, with_visits=False), "measurement_concept_id"),
        "observation": (cdm.observation_rows(src, with_visits=False), "observation_concept_id"),
        "visit_occurrence": (cdm.visit_occurrence(src), "visit_concept_id"),
    }


def concept_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.concept_record_counts(_main_concepts(source(spark, folder)))


def approx_distinct_persons_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    return quality.concept_record_counts(_main_concepts(source(spark, folder)), approx_rsd=0.01)


def approx_marker_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    src = source(spark, folder)
    known = vocab.resolve_codes(src["concept"], vocab.code_list(
        spark, [("LOINC", code) for _, code in cohorts.DEFAULT_MARKERS]))
    known = known.where(F.col("concept_id").isNotNull()).select(
        "code", F.col("concept_id").cast("int").alias("measurement_concept_id"))
    # only marker records are mapped: the code filter runs at the scan side of a broadcast semi join
    obs = src["observations"]
    codes = F.broadcast(known.select(F.col("code").alias("_mcode")))
    obs = obs.join(codes, obs["CODE"] == codes["_mcode"], "left_semi")
    rows = cdm.map_measurements(src, cdm.measurement_observations(obs), with_visits=False)
    rows = rows.join(F.broadcast(known), "measurement_concept_id")
    return stats.approx_quantiles(rows, ["code"], "value_as_number", [0.5, 0.9, 0.99],
                                  ["p50", "p90", "p99"])


# -- loads ------------------------------------------------------------------------------

def load_staging_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return etl.staging_counts(etl.load_staging(spark, folder))


def load_remaining_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return etl.patient_counts(etl.load_staging(spark, folder, names=REMAINING_EXTRACTS))


def load_vocabulary_supplements(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return etl.load_supplements(TableFolder(spark, folder), out or new_work_dir(spark, "vocabulary-supplements"))


def load_vocabulary_files(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    raw = {n: t[n] for n in VOCABULARY_TABLES if t.has(n)}
    _, report = etl.load_vocabulary(spark, raw, new_work_dir(spark, "vocabulary"))
    return report


def conform_vocabulary_dates(spark: SparkSession, folder: str) -> DataFrame:
    loaded, rejected = vocab_src.conform_vocabulary(TableFolder(spark, folder)["concept"], "concept")
    out = new_work_dir(spark, "concept")
    n_rejected = sinks.write_and_read(rejected, f"{out}/rejected").count()
    log.log(logging.WARNING if n_rejected else logging.INFO, "concept rows rejected for their dates: %s", n_rejected)
    return sinks.write_and_read(loaded, f"{out}/concept")


def cdm_etl_load(spark: SparkSession, folder: str) -> DataFrame:
    return etl.build_cdm(source(spark, folder), new_work_dir(spark, "cdm"))


def full_model_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return etl.build_full_model(source(spark, folder), out or new_work_dir(spark, "model"))


def cdm_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return etl.table_counts(source(spark, folder))


def validate_cdm_load(spark: SparkSession, folder: str) -> DataFrame:
    status = sinks.write_and_read(etl.check_load(source(spark, folder)),
                                  f"{new_work_dir(spark, 'load-checks')}/status")
    etl.enforce(status)
    return status


def count_qualifying_patients(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    t = TableFolder(spark, folder)
    if not t.has("conditions"):
        out = spark.createDataFrame([(0, 0 >= n)], "n_qualifying bigint, enough boolean")
    else:
        out = population.count_qualifying(t["conditions"], cohorts.DEFAULT_DISEASE_CODE, n)
    row = out.first()
    log.log(logging.INFO if row["enough"] else logging.WARNING, "qualifying patients: %s (enough for %s: %s)", row["n_qualifying"], n, row["enough"])
    if not row["enough"]:
        raise population.PopulationError(
            f"only {row['n_qualifying']} qualifying patients for a sample of {n}")
    return spark.createDataFrame([tuple(row)], out.schema)


def sample_patients(spark: SparkSession, folder: str, n: int = 10, seed: int = 20240101) -> DataFrame:
    pool = population.qualifying_patients(TableFolder(spark, folder)["conditions"],
                                          cohorts.DEFAULT_DISEASE_CODE)
    return population.checked_sample(pool, n, seed)


# -- runs ----------------------------------------------------------------------------------

def cohort_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    return study_plan.run_study(study(spark, folder), new_work_dir(spark, "study"))


def extract_disease_population(spark: SparkSession, folder: str, n: int = 10,
                               seed: int = 20240101) -> DataFrame:
    t = TableFolder(spark, folder)
    names = [x for x in (*EXTRACTS, *REFERENCE_TABLES, *VOCABULARY_TABLES) if t.has(x)]
    out = new_work_dir(spark, "extract")
    return extraction.extract_population({x: t[x] for x in names}, cohorts.DEFAULT_DISEASE_CODE,
                                         n, seed, out)


def end_to_end_study_run(spark: SparkSession, folder: str, n: int = 10,
                         seed: int = 20240101, run_dir: str | None = None) -> DataFrame:
    """A whole study run; a call with the ``run_dir`` of a stopped run resumes it."""
    return StudyRun(spark, folder, run_dir or new_work_dir(spark, "study-run"), n=n, seed=seed).run()


# -- streams ----------------------------------------------------------------------------------

# Size of the files that one micro-batch takes.
STREAM_BATCH = 1 << 30


def _stream_dirs(spark: SparkSession, name: str, run_dir: str | None) -> tuple[str, str]:
    """Output and checkpoint folders; those of an earlier run continue it."""
    run = run_dir or new_work_dir(spark, name)
    return f"{run}/out", f"{run}/checkpoint"


def stream_measurement_ingest(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-measurement", run_dir)
    obs = sj.file_stream(spark, table_path(folder, "observations"), bytes_per_trigger=STREAM_BATCH)
    sj.ingest_measurements(obs, source(spark, folder), out, ckpt)
    return sj.read_measurements(spark, out)


def stream_cohort_index_dates(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-cohort", run_dir)
    s = study(spark, folder)
    cond = sj.file_stream(spark, table_path(folder, "conditions"), bytes_per_trigger=STREAM_BATCH)
    sj.maintain_cohort(cond, s.src, s.disease_codes, out, ckpt)
    return vt.read_latest(spark, out, sj.COHORT_SCHEMA)


def stream_daily_marker_counts(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-marker-days", run_dir)
    obs = sj.file_stream(spark, table_path(folder, "observations"), bytes_per_trigger=STREAM_BATCH)
    sj.count_marker_days(obs, out, ckpt)
    return vt.read_latest(spark, out, sj.COUNT_SCHEMA)


def stream_dedupe_encounters(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-encounters", run_dir)
    enc = sj.file_stream(spark, table_path(folder, "encounters"), bytes_per_trigger=STREAM_BATCH)
    sj.dedupe_encounters(enc, out, ckpt)
    return spark.read.parquet(out)


def stream_clinical_eras(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-eras", run_dir)
    src = source(spark, folder)
    parts = []
    for domain, (extract, _) in sj.ERA_SOURCES.items():
        records = sj.file_stream(spark, table_path(folder, extract), bytes_per_trigger=STREAM_BATCH)
        sj.maintain_eras(records, src, domain, f"{out}/{domain}", f"{ckpt}/{domain}")
        parts.append(sj.read_eras(spark, f"{out}/{domain}", domain))
    return parts[0].unionByName(parts[1])
