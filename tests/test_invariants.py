"""Invariants of the model load on the given tables."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlake.operators import cdm, cohorts, eras
from cohortlake.operators.cdm import CdmSource
from cohortlake.operators.cohorts import Study
from cohortlake.sources.tables import TableFolder


@pytest.fixture(scope="module")
def src(spark):
    root = os.environ["TEST_DATA_DIR"]
    name = "odd" if os.path.isdir(os.path.join(root, "odd")) else "sf0.01"
    return CdmSource(TableFolder(spark, os.path.join(root, name)))


def test_measurements_and_observations_partition_known_observations(src):
    known = src["observations"].join(src["patients"].select(F.col("Id").alias("PATIENT")).distinct(), "PATIENT")
    assert cdm.measurement_rows(src).count() + cdm.observation_rows(src).count() == known.count()


def test_keys_are_dense_and_unique(src):
    p = src.person_rows
    n = p.count()
    assert p.agg(F.min("person_id"), F.max("person_id"), F.count_distinct("person_id")).first() == (1, n, n)
    ids = cdm.condition_occurrence(src).select("condition_occurrence_id")
    m = ids.count()
    assert ids.agg(F.min("condition_occurrence_id"), F.max("condition_occurrence_id"),
                   F.count_distinct("condition_occurrence_id")).first() == (1, m, m)


def test_eras_never_overlap_within_a_person_and_concept(src):
    e = eras.condition_era(src)
    w = Window.partitionBy("person_id", "condition_concept_id").orderBy("condition_era_start_date")
    prev_end = F.lag("condition_era_end_date").over(w)
    bad = e.withColumn("p", prev_end).where(F.col("p").isNotNull()
                                            & (F.datediff("condition_era_start_date", "p") <= 30))
    assert bad.count() == 0


def test_results_survive_repartitioning(spark, src):
    tables = {n: src[n].repartition(3) for n in ("patients", "encounters", "conditions", "medications",
                                                 "observations", "concept", "concept_ancestor")}
    a = cohorts.comorbidity_prevalence(Study(src)).collect()
    b = cohorts.comorbidity_prevalence(Study(CdmSource(tables))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_first_treatment_has_one_row_per_treated_person(src):
    study = Study(src)
    first = cohorts.time_to_first_treatment(cohorts.treatment_exposures(study))
    assert first.count() == first.select("person_id").distinct().count()
    treated = cohorts.treatment_exposures(study).select("person_id").distinct().count()
    assert first.count() == treated
