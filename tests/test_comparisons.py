"""Matched controls, device exposures, the whole model and the claims side table."""

import os
from collections import defaultdict

import pytest

from cohortlake.plans import jobs
from tests.compare import assert_same, duck

DEVICES_SQL = """
WITH pmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS person_id FROM (SELECT DISTINCT Id FROM patients) t),
vmap AS (SELECT Id, row_number() OVER (ORDER BY Id) AS visit_occurrence_id FROM (SELECT DISTINCT Id FROM encounters) t),
concepts AS (SELECT concept_id, concept_code, vocabulary_id, standard_concept FROM concept
             UNION ALL SELECT concept_id, concept_code, vocabulary_id, standard_concept FROM concept_additions
             WHERE concept_name <> ''),
std AS (SELECT concept_code, min(concept_id) AS cid FROM concepts
        WHERE standard_concept = 'S' AND vocabulary_id = 'SNOMED' GROUP BY concept_code)
SELECT p.person_id, coalesce(s.cid, 0) AS device_concept_id, CAST(d.START AS DATE) AS device_exposure_start_date,
       CAST(d.STOP AS DATE) AS device_exposure_end_date, 32817 AS device_type_concept_id, d.UDI AS unique_device_id,
       v.visit_occurrence_id, d.CODE AS device_source_value, coalesce(s.cid, 0) AS device_source_concept_id
FROM devices d JOIN pmap p ON p.Id = d.PATIENT LEFT JOIN vmap v ON v.Id = d.ENCOUNTER LEFT JOIN std s ON s.concept_code = d.CODE
"""
ELIGIBLE_SQL = """
WITH people AS (SELECT row_number() OVER (ORDER BY Id) AS person_id, any_value(GENDER) AS GENDER,
                       any_value(BIRTHDATE) AS b, any_value(DEATHDATE) AS d FROM patients GROUP BY Id)
SELECT c.person_id, o.person_id FROM cohort c JOIN people p USING (person_id)
JOIN people o ON lower(o.GENDER) = lower(p.GENDER) AND year(o.b) = year(p.b) AND o.b <= c.index_date
             AND (o.d IS NULL OR o.d > c.index_date)
WHERE o.person_id NOT IN (SELECT person_id FROM cohort)
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_case_gets_the_controls_it_can(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {name}")
    con = duck(folder)
    cohort = jobs.disease_cohort(spark, folder).toPandas()
    con.register("cohort", cohort)
    eligible = defaultdict(set)
    for case, control in con.sql(ELIGIBLE_SQL).fetchall():
        eligible[case].add(control)
    rows = jobs.matched_control_cohort(spark, folder).collect()
    drawn = defaultdict(list)
    for r in rows:
        drawn[r.case_person_id].append(r.control_person_id)
    assert drawn.keys() == eligible.keys()
    for case, controls in drawn.items():
        assert len(set(controls)) == len(controls) == min(4, len(eligible[case])) and set(controls) <= eligible[case]
    assert sorted(rows) == sorted(jobs.matched_control_cohort(spark, folder).collect())


def test_device_exposures_use_the_separate_concepts(spark, sf001):
    got = jobs.cdm_device_exposure(spark, sf001)
    assert_same(got, sf001, DEVICES_SQL, ignore=("device_exposure_id",))
    ids = sorted(r[0] for r in got.select("device_exposure_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_full_model_counts_match_its_tables_and_reruns_replace(spark, sf0001, tmp_path):
    first = sorted(jobs.full_model_build(spark, sf0001, str(tmp_path)).collect())
    assert first == sorted(jobs.full_model_build(spark, sf0001, str(tmp_path)).collect())
    counts = {r.table_name: (r.row_count, r.n_persons) for r in first}
    assert len(counts) == 19 and counts["cost"][1] is None and counts["person"][0] == counts["person"][1]
    for name in ("visit_detail", "drug_era", "device_exposure", "location"):
        assert counts[name][0] == getattr(jobs, f"cdm_{name}")(spark, sf0001).count()


def test_claims_and_unclaimed_charges_add_up(spark, sf001, tmp_path):
    claims = jobs.claims_reconciliation(spark, sf001, str(tmp_path))
    total = claims.selectExpr("sum(n_transactions)").first()[0] + spark.read.parquet(f"{tmp_path}/unclaimed").count()
    parts = [duck(sf001).sql(f"SELECT count(*) FROM ({q})").fetchall()[0][0] for q in (
        "SELECT DISTINCT Id FROM encounters", "SELECT DISTINCT * FROM procedures", "SELECT DISTINCT * FROM medications")]
    assert total == sum(parts)


def test_supplements_are_appended_once(spark, sf0001, tmp_path):
    loaded = [jobs.load_vocabulary_supplements(spark, sf0001, str(tmp_path)).first().rows_loaded for _ in range(2)]
    core = spark.read.parquet(f"{sf0001}/concept.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/concept").count() == core + loaded[0] == core + loaded[1]
