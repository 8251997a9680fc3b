"""Log odds of treatment and pairs within a caliper."""

import math
import random

import pytest

from cohortlake.operators import propensity
from cohortlake.plans import jobs
from tests.compare import assert_same

MEMBERS = "person_id long, treated int, log_odds double"


def check_pairs(spark, rows, caliper=0.2):
    """Pairs are valid, and a search over all pairs of people left over finds none that fits."""
    pairs = propensity.caliper_pairs(spark.createDataFrame(rows, MEMBERS), caliper).collect()
    odds = {p: x for p, _, x in rows}
    flag = {p: t for p, t, _ in rows}
    mean = sum(odds.values()) / len(odds)
    unit = math.sqrt(sum((x - mean) ** 2 for x in odds.values()) / max(len(odds) - 1, 1)) or 1.0
    used = [p for r in pairs for p in (r.treated_person_id, r.untreated_person_id)]
    assert len(used) == len(set(used))
    for r in pairs:
        assert flag[r.treated_person_id] == 1 and flag[r.untreated_person_id] == 0
        assert r.gap == pytest.approx(abs(odds[r.treated_person_id] - odds[r.untreated_person_id]) / unit, abs=1e-9)
        assert r.gap <= caliper
    left = set(odds) - set(used)
    assert not any(abs(odds[a] - odds[b]) / unit <= caliper * (1 - 1e-9)
                   for a in left if flag[a] for b in left if not flag[b])
    return sorted(pairs)


@pytest.mark.parametrize("seed, share, spread", [(2, 0.1, 1.0), (3, 0.5, 30.0)])
def test_no_further_pair_is_possible(spark, seed, share, spread):
    rng = random.Random(seed)
    rows = [(i, int(rng.random() < share), rng.gauss(0, 1) ** 3 * spread) for i in range(300)]
    assert check_pairs(spark, rows) == check_pairs(spark, rng.sample(rows, len(rows)))


def test_people_alike_are_all_paired(spark):
    assert len(check_pairs(spark, [(i, int(i % 3 == 0), -1.5) for i in range(90)])) == 30


def test_groups_without_partners(spark):
    assert check_pairs(spark, [(i, 1, float(i)) for i in range(5)]) == []
    assert propensity.caliper_pairs(spark.createDataFrame([], MEMBERS)).count() == 0


@pytest.mark.parametrize("treated", [lambda i: 1, lambda i: 0, lambda i: int(i > 10)])
def test_log_odds_stay_finite(spark, treated):
    rows = spark.createDataFrame([(i, treated(i), float(i), 7.0) for i in range(20)],
                                 "person_id long, treated int, x0 double, x1 double")
    got = [r.log_odds for r in propensity.treatment_log_odds(rows, ["x0", "x1"]).orderBy("person_id").collect()]
    assert all(map(math.isfinite, got)) and got == sorted(got)


def test_report_follows_from_the_stored_members_and_pairs(spark, sf001, tmp_path):
    report = jobs.comparable_treatment_groups(spark, sf001, str(tmp_path))
    names = [r.covariate for r in report.collect()]
    assert {"age", "female", "condition", "drug", "procedure", "measurement"} < set(names) and len(set(names)) == len(names)
    age = f"""WITH m AS (SELECT * FROM '{tmp_path}/members/*.parquet'), p AS (SELECT * FROM '{tmp_path}/matched_pairs/*.parquet'),
      s AS (SELECT sqrt((var_samp(x0) FILTER (treated = 1) + var_samp(x0) FILTER (treated = 0)) / 2) AS s,
                   avg(x0) FILTER (treated = 1) - avg(x0) FILTER (treated = 0) AS d FROM m)
      SELECT 'age' AS covariate, d / s AS difference_before, (SELECT avg(a.x0 - b.x0) FROM p
        JOIN m a ON a.person_id = treated_person_id JOIN m b ON b.person_id = untreated_person_id) / s AS difference_after,
        (SELECT count(*) FROM p) AS n_pairs, (SELECT max(gap) FROM p) AS widest_gap FROM s"""
    assert_same(report.where("covariate = 'age'"), sf001, age)


def test_pairing_evens_out_what_decides_treatment(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        age, flag = rng.gauss(60, 10), float(rng.random() < 0.3)
        odds = (age - 60) / 10 + flag - 1.5
        rows.append((i, int(rng.random() < 1 / (1 + math.exp(-odds))), age, flag, 1.0))
    members = spark.createDataFrame(rows, "person_id long, treated int, x0 double, x1 double, x2 double")
    scored = propensity.treatment_log_odds(members, ["x0", "x1", "x2"])
    names = {"x0": "age", "x1": "diabetes", "x2": "constant"}
    report = {r.covariate: r for r in propensity.covariate_balance(
        scored, names, propensity.caliper_pairs(scored)).collect()}
    assert report["age"].difference_before > 0.5 and abs(report["age"].difference_after) < 0.15
    assert report["diabetes"].difference_before > 0.2 and abs(report["diabetes"].difference_after) < 0.2
    assert report["constant"].difference_before is None and report["constant"].n_pairs > 100
