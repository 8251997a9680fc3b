"""The disease study run: cohort, comorbidities, markers and treatments.

``run_study`` resolves the disease and builds the cohort first, so an
unresolved disease code or an empty cohort stops the run before any result
file is written. The four results are written as comma-separated files with
a header (NULL as ``NA``), also when empty.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from cohortlake.operators import cohorts
from cohortlake.operators.cohorts import Study
from cohortlake.sources import sinks

RESULT_FILES = ("comorbidity_prevalence", "disease_progression", "treatment_exposures",
                "time_to_first_treatment")


def study_results(study: Study) -> dict[str, DataFrame]:
    """The cohort and the four result tables of a study (lazy)."""
    exposures = cohorts.treatment_exposures(study)
    return {
        "cohort": cohorts.disease_cohort(study),
        "comorbidity_prevalence": cohorts.comorbidity_prevalence(study),
        "disease_progression": cohorts.disease_progression(study),
        "treatment_exposures": exposures,
        "time_to_first_treatment": cohorts.time_to_first_treatment(exposures),
    }


def run_study(study: Study, out_dir: str) -> DataFrame:
    """Write the four result files below ``out_dir``; return rows per result.

    The result files are ``<out_dir>/<name>.csv`` (a folder of parts).
    Row counts are read back from the written files.
    """
    spark = study.spark
    study.cohort  # resolves the disease and checks the cohort before writing
    # shared lookups are built once here, before the writer threads use them
    study.comorbidity_labels, study.marker_concepts, study.ingredient_codes
    results = study_results(study)

    def write(name: str) -> tuple[str, int]:
        path = f"{out_dir}/{name}.csv"
        sinks.write_results_csv(results[name], path)
        return name, sinks.read_results_csv(spark, path, results[name].schema).count()

    # the result files are independent jobs and are written at the same time
    with ThreadPoolExecutor(max_workers=len(RESULT_FILES)) as pool:
        counts = [("cohort", study.cohort_size), *pool.map(write, RESULT_FILES)]
    return spark.createDataFrame(counts, "result_name string, row_count bigint")
