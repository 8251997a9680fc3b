"""The disease study on a hand-computed example."""

import datetime as dt

import pytest

from cohortlake.operators import cohorts
from cohortlake.operators.cdm import CdmSource
from cohortlake.operators.cohorts import Study, StudyError
from tests.fixtures import study_tables

D = dt.date


@pytest.fixture(scope="module")
def study(spark):
    return Study(CdmSource(study_tables(spark)))


def test_cohort_uses_descendants_and_earliest_start(study):
    got = sorted(tuple(r) for r in cohorts.disease_cohort(study).collect())
    assert got == [(1, D(2010, 1, 10)), (2, D(2015, 6, 1)), (3, D(2018, 1, 1))]


def test_prevalence_counts_any_time_and_nulls_unresolved(study):
    rows = {r["comorbidity"]: r for r in cohorts.comorbidity_prevalence(study).collect()}
    assert rows["Diabetes mellitus"]["n_with"] == 1
    assert rows["Diabetes mellitus"]["prevalence"] == 0.3333
    assert rows["Osteoporosis"]["n_with"] == 0 and rows["Osteoporosis"]["prevalence"] == 0.0
    assert rows["Cardiovascular disease"]["prevalence"] == 0.0
    dep = rows["Depressive disorder"]
    assert dep["concept_id"] is None and dep["n_with"] is None and dep["prevalence"] is None
    assert {r["n_cohort"] for r in rows.values()} == {3}


def test_prevalence_at_index_only_counts_earlier_conditions(study):
    rows = {r["comorbidity"]: r for r in cohorts.comorbidity_prevalence(study, before_index=True).collect()}
    assert rows["Diabetes mellitus"]["n_with"] == 1  # 2005 diagnosis precedes the 2010 index


def test_progression_keeps_unparsable_values_and_text_rows_drop(study):
    got = sorted((r["person_id"], r["days_from_index"], r["value_as_number"])
                 for r in cohorts.disease_progression(study).collect())
    assert got == [(1, -5, 12.5), (1, 30, None)]


def test_exposures_count_pre_index_use(study):
    got = sorted((r["person_id"], r["ingredient"], r["days_from_index"])
                 for r in cohorts.treatment_exposures(study).collect())
    assert got == [(1, "adalimumab", 10), (1, "methotrexate", 10), (2, "methotrexate", -2)]


def test_first_treatment_breaks_ties_by_name(study):
    got = sorted((r["person_id"], r["first_agent"], r["first_agent_class"])
                 for r in cohorts.time_to_first_treatment(cohorts.treatment_exposures(study)).collect())
    assert got == [(1, "adalimumab", "biologic"), (2, "methotrexate", "DMARD")]


def test_unresolved_disease_fails(spark):
    bad = Study(CdmSource(study_tables(spark)), disease_code="NOT-A-CODE")
    with pytest.raises(StudyError):
        bad.cohort


def test_empty_cohort_fails(spark):
    tables = study_tables(spark)
    tables["conditions"] = tables["conditions"].where("CODE = '73211009'")
    with pytest.raises(StudyError):
        Study(CdmSource(tables)).cohort


def test_pair_counts_take_any_number_of_labels_and_quotes(spark):
    labels = tuple((f"Crohn's disease {k}", "73211009") for k in range(70))
    rows = cohorts.comorbidity_pair_counts(Study(CdmSource(study_tables(spark)), comorbidities=labels)).collect()
    assert len(rows) == 70 * 69 // 2 and {r["n_persons"] for r in rows} == {1}
